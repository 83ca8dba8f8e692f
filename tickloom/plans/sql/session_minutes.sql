-- The 391 minutes of every symbol-day.
WITH series AS {{regular_series}}
SELECT symbol, date_string, time_idx, timed FROM {{series_grid}}
