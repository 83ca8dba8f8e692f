WITH changes AS (
    SELECT DISTINCT * FROM order_events
    WHERE venue = 'MAIN' AND price > 0 AND side IN ('Buy', 'Sell') AND book_change IS NOT NULL
), levels AS (
    SELECT symbol, date_string, timed, side, price,
           (sum(book_change) FILTER (time < timed))::BIGINT AS size
    FROM {{session_minutes}} JOIN changes USING (symbol, date_string)
    GROUP BY ALL
)
SELECT symbol, date_string, timed,
       coalesce(list(price ORDER BY price DESC) FILTER (size > 0 AND side = 'Buy'), [])[:5]
           AS bid_prices,
       coalesce(list(size ORDER BY price DESC) FILTER (size > 0 AND side = 'Buy'), [])[:5]
           AS bid_sizes,
       coalesce(list(price ORDER BY price) FILTER (size > 0 AND side = 'Sell'), [])[:5]
           AS ask_prices,
       coalesce(list(size ORDER BY price) FILTER (size > 0 AND side = 'Sell'), [])[:5] AS ask_sizes
FROM levels GROUP BY ALL
