WITH series AS (
    SELECT * REPLACE (opens + INTERVAL 30 MINUTE AS opens, 60 AS last_idx) FROM {{market_series}}
), stored AS (
    SELECT symbol, date_string, '1h' AS timelenname, 'MINUTE' AS tsunit, count(*) AS day_buckets,
           sum(coalesce(orders[74], 0)) AS day_orders, sum(coalesce(trades_count, 0)) AS day_trades
    FROM {{series_features}} GROUP BY ALL
)
SELECT request_id, count(day_buckets) = count(*) AS loaded,
       count(*) - count(day_buckets) AS days_missing,
       min(date_string) FILTER (day_buckets IS NULL) AS first_missing,
       CASE WHEN loaded THEN sum(day_buckets)::BIGINT END AS buckets,
       CASE WHEN loaded THEN sum(day_orders)::BIGINT END AS order_count,
       CASE WHEN loaded THEN sum(day_trades)::BIGINT END AS trade_count
FROM {{dataset_manifest}} LEFT JOIN stored USING (symbol, date_string, timelenname, tsunit)
GROUP BY request_id
