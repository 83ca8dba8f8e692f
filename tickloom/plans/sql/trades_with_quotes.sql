WITH priced AS (SELECT DISTINCT * FROM trades WHERE price > 0),
tested AS (
    SELECT t.symbol, t.date_string, t.seq, t.time, t.price, t.trade_size,
           arg_max(e.price, (e.time, e.seq)) AS other_price
    FROM priced t
    LEFT JOIN priced e ON e.symbol = t.symbol AND e.date_string = t.date_string
        AND e.price <> t.price AND (e.time, e.seq) < (t.time, t.seq)
    GROUP BY ALL
)
SELECT t.symbol, t.date_string, t.seq, price, trade_size, q.seq AS quote_seq,
       epoch_us(t.time) - epoch_us(q.time) AS quote_age_us, mid AS mid_price,
       2 * abs(price - mid) AS effective_spread,
       coalesce(nullif(sign(price::DECIMAL(30, 6) - mid::DECIMAL(30, 6)), 0),
                sign(price - other_price), 0)::INT AS direction
FROM tested t
ASOF LEFT JOIN {{standing_quotes}} q
    ON t.symbol = q.symbol AND t.date_string = q.date_string AND t.time > q.time
