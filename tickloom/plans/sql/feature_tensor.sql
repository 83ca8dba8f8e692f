WITH series AS {{market_series}}
SELECT symbol, (dense_rank() OVER (ORDER BY date_string) - 1)::INT AS day_idx, time_idx,
       date_string, features
FROM {{series_features}}
