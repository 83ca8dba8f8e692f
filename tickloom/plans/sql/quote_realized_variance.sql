WITH series AS {{regular_series}}
SELECT symbol, date_string, timed, COLUMNS('^book_sum_')
FROM {{series_quote_bars}} JOIN {{series_grid}} USING (symbol, date_string, time_idx)
