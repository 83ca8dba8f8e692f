WITH moves AS (
    SELECT *, (bid_price + ask_price) / 2 AS mid,
           mid - lag(mid) OVER (PARTITION BY symbol, date_string ORDER BY time, seq) AS move
    FROM {{scan_quotes}} WHERE 0 < bid_price AND bid_price <= ask_price
), ended AS (
    SELECT symbol, date_string, timed + INTERVAL 1 MINUTE AS timed, count(*) AS quoted,
           sum(move * move) AS variance
    FROM moves GROUP BY ALL
), minutes AS (
    SELECT * FROM {{session_minutes}} SEMI JOIN quotes USING (symbol, date_string)
    LEFT JOIN ended USING (symbol, date_string, timed)
)
SELECT m.symbol, m.date_string, m.timed, bid_price, ask_price,
       epoch_us(m.timed) - epoch_us(q.time) AS age_us,
       coalesce(quoted, 0) AS quote_count, coalesce(variance, 0) AS realized_variance
FROM minutes m
ASOF LEFT JOIN {{standing_quotes}} q
    ON m.symbol = q.symbol AND m.date_string = q.date_string AND m.timed > q.time
