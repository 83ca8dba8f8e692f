SELECT * EXCLUDE (load_date), date_trunc('minute', time) AS timed
FROM order_events WHERE venue = 'MAIN' AND price > 0
