SELECT symbol, date_string, timed, book[31] AS maxbid, book[32] AS minask,
       orders[1:72] AS orders_near_touch
FROM {{feature_table}}
SEMI JOIN {{scan_quotes}} USING (symbol, date_string, timed)
SEMI JOIN {{scan_order_events}} USING (symbol, date_string, timed)
