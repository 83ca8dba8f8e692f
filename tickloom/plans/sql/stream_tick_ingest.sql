SELECT table_name, symbol, date_string, count(DISTINCT seq) AS ticks, min(time) AS first_time,
       max(time) AS last_time, max(load_date) AS last_load
FROM {{all_ticks}} GROUP BY ALL
