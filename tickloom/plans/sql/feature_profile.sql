SELECT symbol, name, count(value) AS filled_rows, count(*) - count(value) AS missing_rows,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
       stddev_samp(value) AS stddev_value
FROM {{feature_cells}} JOIN {{feature_names}} USING (feature_idx)
GROUP BY ALL
