WITH series AS (SELECT * FROM {{regular_series}} SEMI JOIN quotes USING (symbol, date_string))
SELECT symbol, date_string, timed, COLUMNS('^book_') FROM {{series_book}}
