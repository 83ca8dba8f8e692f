WITH series AS {{regular_series}}
SELECT * EXCLUDE (session) FROM {{series_contents}}
