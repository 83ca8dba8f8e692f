-- The minutes of the latest date whose close differs from the next minute's.
WITH closes AS {{minute_closes}}
SELECT symbol, date_string, timed, round(after, 6) > round(close, 6) AS went_up,
       coalesce(net_number, 0) AS net_orders
FROM closes
JOIN (SELECT symbol, date_string, timed - INTERVAL 1 MINUTE AS timed, close AS after FROM closes)
    USING (symbol, date_string, timed)
LEFT JOIN {{net_new_orders}} USING (symbol, date_string, timed)
WHERE round(after, 6) <> round(close, 6) AND date_string = (SELECT max(date_string) FROM quotes)
