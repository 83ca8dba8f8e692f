-- One row per bucket with an order event and order feature.
SELECT symbol, date_string, session, timed, feature_idx, name, band,
       (sum(CASE measure WHEN 'Number' THEN 1 ELSE volume END) FILTER (
           (kind = 'None' OR kind = order_type) AND (way = 'None' OR way = side)
           AND (band IS NULL OR behind <= band * 0.01)))::BIGINT AS value
FROM {{series_orders}}, (SELECT * FROM {{feature_names}} WHERE family = 'orders')
GROUP BY ALL
