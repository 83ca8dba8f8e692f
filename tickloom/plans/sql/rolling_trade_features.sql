WITH so_far AS (
    SELECT m.*, t.price, t.quantity, t.timed > m.timed - INTERVAL 30 MINUTE AS recent
    FROM (SELECT * FROM {{session_minutes}} SEMI JOIN trades USING (symbol, date_string)) m
    LEFT JOIN {{scan_trades}} t ON t.symbol = m.symbol AND t.date_string = m.date_string
        AND t.timed BETWEEN m.timed - to_minutes(m.time_idx) AND m.timed
)
SELECT symbol, date_string, timed, count(*) FILTER (recent) AS trade_count,
       coalesce(sum(quantity) FILTER (recent), 0)::BIGINT AS volume,
       max(price) FILTER (recent) AS high_price, min(price) FILTER (recent) AS low_price,
       sum(quantity * price) FILTER (recent) / nullif(volume, 0) AS vwap,
       sum(quantity * price) / nullif(sum(quantity), 0) AS session_vwap
FROM so_far GROUP BY symbol, date_string, timed
