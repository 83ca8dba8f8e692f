SELECT symbol, date_string, timed, book, orders
FROM {{feature_table}}
SEMI JOIN (SELECT symbol, date_string FROM quotes
    UNION SELECT symbol, date_string FROM order_events)
    USING (symbol, date_string)
