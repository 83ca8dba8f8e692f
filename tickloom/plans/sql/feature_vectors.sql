WITH series AS {{regular_series}}
SELECT symbol, date_string, timed, features FROM {{series_features}}
