WITH standing AS (
    SELECT *, lead(time) OVER (PARTITION BY symbol, date_string ORDER BY time, seq) AS replaced
    FROM quotes QUALIFY 0 < bid_price AND bid_price <= ask_price
), shares AS (
    SELECT symbol, date_string, timed, bid_price, ask_price,
           CASE WHEN time IS NULL THEN 0 ELSE greatest(0,
               least(epoch_us(replaced), epoch_us(timed) + 60000000)
               - greatest(epoch_us(time), epoch_us(timed))) END AS stood
    FROM {{session_minutes}} SEMI JOIN quotes USING (symbol, date_string)
    LEFT JOIN standing USING (symbol, date_string)
)
SELECT symbol, date_string, timed, sum(stood)::BIGINT AS covered_us,
       sum(stood * (ask_price - bid_price)) / nullif(sum(stood), 0) AS spread,
       sum(stood * (bid_price + ask_price) / 2) / nullif(sum(stood), 0) AS mid_price
FROM shares GROUP BY ALL
