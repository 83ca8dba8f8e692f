WITH series AS {{regular_series}}
SELECT symbol, date_string, order_type, side, band_ticks,
       count(*) AS number, sum(volume)::BIGINT AS volume
FROM {{series_orders}}, unnest([0, 5, 10, 25, 50, 100, 250, 500, 1000]) bands(band_ticks)
WHERE order_type IS NOT NULL AND behind <= band_ticks * 0.01
GROUP BY ALL
