SELECT symbol, date_string, row_no, seq, date_trunc('minute', time) AS timed,
       spread, mid_price, weighted_price, COLUMNS('_(diff|diff2|logreturn)$')
FROM {{quote_changes}}
