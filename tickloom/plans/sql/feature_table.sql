WITH series AS {{regular_series}}
SELECT * EXCLUDE (session, time_idx, features) FROM {{series_features}}
