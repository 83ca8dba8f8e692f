SELECT symbol, date_string, seq, time, spread, mid_price, weighted_price FROM {{quote_changes}}
