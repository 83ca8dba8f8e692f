WITH mix AS (
    SELECT symbol, coalesce(trade_condition, '(none)') AS trade_condition, count(*) AS trade_count,
           coalesce(sum(trade_size), 0)::BIGINT AS volume, sum(trade_size * price) AS value
    FROM trades WHERE price > 0 GROUP BY ALL
)
SELECT * EXCLUDE (value),
       volume / nullif(sum(volume) OVER (PARTITION BY symbol), 0) AS volume_share,
       value / nullif(volume, 0) AS vwap
FROM mix
