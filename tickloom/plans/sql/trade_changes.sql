-- Priced trades with the changes to the next one.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, date_string ORDER BY time, seq) AS row_no
    FROM trades WHERE price > 0
)
SELECT t.*, t.trade_size AS quantity, t.price - n.price AS price_diff,
       pow(t.price - n.price, 2) AS price_diff2, ln(t.price / n.price) AS logreturn
FROM numbered t
ASOF LEFT JOIN numbered n
    ON t.symbol = n.symbol AND t.date_string = n.date_string AND t.row_no < n.row_no
