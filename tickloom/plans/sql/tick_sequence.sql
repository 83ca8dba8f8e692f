SELECT symbol, date_string, time, seq, row_no FROM {{quote_changes}}
