SELECT symbol, date_string, time, seq, bid_price, bid_size, ask_price, ask_size,
       spread, mid_price, weighted_price
FROM {{quote_changes}} WHERE 0 < bid_price AND bid_price <= ask_price
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date_string DESC, row_no DESC) = 1
