WITH due AS (
    SELECT *, time + to_seconds(horizon_seconds) AS due
    FROM {{trades_with_quotes}}
    JOIN (SELECT DISTINCT symbol, date_string, seq, time FROM trades)
        USING (symbol, date_string, seq),
    unnest([1, 60, 300]) horizons(horizon_seconds)
    WHERE mid_price IS NOT NULL AND direction <> 0 AND trade_size > 0
)
SELECT t.symbol, t.date_string, horizon_seconds, count(*) AS trade_count,
       sum(trade_size)::BIGINT AS volume,
       sum(2 * direction * (q.mid - mid_price) * trade_size) / sum(trade_size) AS price_impact,
       sum(2 * direction * (price - q.mid) * trade_size) / sum(trade_size) AS realized_spread
FROM due t
ASOF JOIN {{standing_quotes}} q
    ON t.symbol = q.symbol AND t.date_string = q.date_string AND t.due >= q.time
GROUP BY ALL
