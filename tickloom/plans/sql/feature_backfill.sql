WITH series AS {{market_series}}
SELECT * EXCLUDE (session) FROM {{series_contents}}
