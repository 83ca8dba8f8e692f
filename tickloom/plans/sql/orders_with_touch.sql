WITH series AS {{regular_series}}
SELECT symbol, date_string, seq, timed, side, order_type, price, volume, maxbid, minask,
       CASE WHEN behind <= 0 THEN 0 WHEN behind <= 0.05 THEN 5
            WHEN behind <= 0.10 THEN 10 WHEN behind <= 0.50 THEN 50 END AS band
FROM {{series_orders}}
