SELECT * EXCLUDE (load_date), date_trunc('minute', time) AS timed FROM quotes
