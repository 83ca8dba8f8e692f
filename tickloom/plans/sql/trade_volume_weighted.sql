WITH series AS {{regular_series}}
SELECT symbol, date_string, timed, COLUMNS('^trades_vol_weighted_')
FROM {{series_trade_bars}} JOIN {{series_grid}} USING (symbol, date_string, time_idx)
