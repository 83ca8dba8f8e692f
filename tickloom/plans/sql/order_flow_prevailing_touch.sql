WITH events AS (
    SELECT e.symbol, e.date_string, e.timed, q.mid, coalesce(abs(book_change), 0) AS volume,
           CASE side WHEN 'Buy' THEN bid_price::DECIMAL(30, 6) - price::DECIMAL(30, 6)
                     WHEN 'Sell' THEN price::DECIMAL(30, 6) - ask_price::DECIMAL(30, 6) END
                         AS behind
    FROM {{scan_order_events}} e
    ASOF LEFT JOIN {{standing_quotes}} q
        ON e.symbol = q.symbol AND e.date_string = q.date_string AND e.time > q.time
)
SELECT symbol, date_string, timed, count(*) AS number_all, count(*) - count(mid) AS number_unquoted,
       count(*) FILTER (behind <= 0) AS number_touch,
       count(*) FILTER (behind <= 0.05) AS number_touch5,
       count(*) FILTER (behind <= 0.10) AS number_touch10,
       count(*) FILTER (behind <= 0.50) AS number_touch50,
       sum(if(behind <= 0, volume, 0))::BIGINT AS volume_touch,
       sum(if(behind <= 0.05, volume, 0))::BIGINT AS volume_touch5,
       sum(if(behind <= 0.10, volume, 0))::BIGINT AS volume_touch10,
       sum(if(behind <= 0.50, volume, 0))::BIGINT AS volume_touch50
FROM events SEMI JOIN {{session_minutes}} USING (symbol, date_string, timed)
GROUP BY ALL
