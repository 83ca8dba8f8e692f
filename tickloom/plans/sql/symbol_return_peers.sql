WITH closes AS (
    SELECT symbol, date_string, epoch_us(time) // 900000000 AS slot,
           last(mid ORDER BY time) AS close
    FROM {{standing_quotes}} GROUP BY ALL
), returns AS (
    SELECT c.symbol, c.date_string, c.slot, ln(c.close / b.close) AS r
    FROM closes c
    JOIN closes b ON b.symbol = c.symbol AND b.date_string = c.date_string AND b.slot = c.slot - 1
), pairs AS (
    SELECT a.symbol, b.symbol AS peer, count(*) AS shared, corr(a.r, b.r) AS correlation
    FROM returns a JOIN returns b USING (date_string, slot)
    WHERE a.symbol <> b.symbol
    GROUP BY ALL
    HAVING count(*) >= 20 AND stddev_samp(a.r) > 1e-7 AND stddev_samp(b.r) > 1e-7
)
SELECT symbol,
       (row_number() OVER (PARTITION BY symbol ORDER BY round(correlation, 9) DESC, peer))::INT
           AS rank_no,
       peer, shared, correlation
FROM pairs QUALIFY rank_no <= 3
