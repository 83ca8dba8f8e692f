-- Every symbol-day with a tick.
SELECT symbol, date_string FROM quotes
UNION SELECT symbol, date_string FROM order_events
UNION SELECT symbol, date_string FROM trades
