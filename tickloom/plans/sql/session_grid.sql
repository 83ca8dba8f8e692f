WITH series AS {{requested_series}}
SELECT symbol, timelenname, tsunit, date_string, time_idx, timed,
       strftime(timezone('America/New_York', timed), '%H:%M:%S') AS local_time
FROM {{series_grid}} JOIN series USING (symbol, date_string, session)
