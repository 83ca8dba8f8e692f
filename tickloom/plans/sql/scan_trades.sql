SELECT * EXCLUDE (load_date, trade_size), trade_size AS quantity,
       date_trunc('minute', time) AS timed
FROM trades WHERE price > 0
