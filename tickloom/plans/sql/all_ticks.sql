-- The columns that the three tick tables share.
SELECT 'quotes' AS table_name, symbol, date_string, time, seq, load_date FROM quotes
UNION ALL SELECT 'order_events', symbol, date_string, time, seq, load_date FROM order_events
UNION ALL SELECT 'trades', symbol, date_string, time, seq, load_date FROM trades
