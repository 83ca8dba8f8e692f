-- Quotes with their derived prices and the changes to the next quote.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, date_string ORDER BY time, seq) AS row_no,
           ask_price - bid_price AS spread, (bid_price + ask_price) / 2 AS mid_price,
           (ask_size * bid_price + bid_size * ask_price) / nullif(ask_size + bid_size, 0)
               AS weighted_price
    FROM quotes
)
SELECT q.*,
       q.mid_price - n.mid_price AS mid_price_diff,
       pow(q.mid_price - n.mid_price, 2) AS mid_price_diff2,
       ln(CASE WHEN q.mid_price * n.mid_price > 0 THEN q.mid_price / n.mid_price END)
           AS mid_price_logreturn,
       q.weighted_price - n.weighted_price AS weighted_price_diff,
       pow(q.weighted_price - n.weighted_price, 2) AS weighted_price_diff2,
       ln(CASE WHEN q.weighted_price * n.weighted_price > 0
               THEN q.weighted_price / n.weighted_price END) AS weighted_price_logreturn
FROM numbered q
ASOF LEFT JOIN numbered n
    ON q.symbol = n.symbol AND q.date_string = n.date_string AND q.row_no < n.row_no
