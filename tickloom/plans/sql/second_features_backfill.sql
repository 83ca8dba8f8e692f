WITH series AS (
    SELECT * REPLACE (opens + INTERVAL 30 MINUTE AS opens, 1 AS step, 3600 AS last_idx)
    FROM {{regular_series}}
)
SELECT symbol, date_string, date_trunc('minute', timed) AS timed, count(*) AS buckets,
       count(orders[74]) AS order_seconds, count(trades_count) AS trade_seconds,
       sum(list_count(features))::BIGINT AS filled_values,
       coalesce(sum(list_sum(list_transform(features, lambda v: abs(v)))), 0) AS abs_sum
FROM {{series_features}}
GROUP BY ALL
