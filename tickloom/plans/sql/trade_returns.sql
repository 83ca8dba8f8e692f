SELECT symbol, date_string, row_no, seq, date_trunc('minute', time) AS timed,
       quantity, price, price_diff, price_diff2, logreturn
FROM {{trade_changes}}
