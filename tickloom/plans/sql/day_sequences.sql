SELECT symbol, date_string,
       (row_number() OVER (PARTITION BY symbol ORDER BY date_string) - 1)::INT AS day_idx,
       list(features ORDER BY timed) AS matrix
FROM {{feature_vectors}}
GROUP BY symbol, date_string
