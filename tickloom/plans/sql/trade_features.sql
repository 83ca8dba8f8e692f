WITH series AS (SELECT * FROM {{regular_series}} SEMI JOIN trades USING (symbol, date_string))
SELECT symbol, date_string, timed, COLUMNS('^trades_')
FROM {{series_grid}} LEFT JOIN {{series_trade_bars}} USING (symbol, date_string, time_idx)
