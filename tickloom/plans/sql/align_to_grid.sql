WITH series AS {{regular_series}}
SELECT symbol, date_string, timed, trades_count
FROM {{series_grid}} LEFT JOIN {{series_trade_bars}} USING (symbol, date_string, time_idx)
