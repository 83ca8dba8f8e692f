-- The last two-sided quote of each instant.
SELECT symbol, date_string, time, seq, bid_price, ask_price, (bid_price + ask_price) / 2 AS mid
FROM quotes WHERE 0 < bid_price AND bid_price <= ask_price
QUALIFY row_number() OVER (PARTITION BY symbol, date_string, time ORDER BY seq DESC) = 1
