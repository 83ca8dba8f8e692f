-- Each minute's new Buy minus new Sell orders, by number and by shares.
SELECT symbol, date_string, timed, sum(if(side = 'Buy', 1, -1))::BIGINT AS net_number,
       sum(if(side = 'Buy', book_change, -book_change))::BIGINT AS net_shares
FROM {{scan_order_events}} WHERE reason IN ('New Order', 'Changed') AND side IN ('Buy', 'Sell')
GROUP BY ALL
