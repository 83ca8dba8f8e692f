WITH spans AS (
    SELECT symbol,
           unnest(generate_series(min(date_string)::DATE, max(date_string)::DATE, INTERVAL 1 DAY))
               AS day
    FROM {{tick_days}} GROUP BY symbol
)
SELECT symbol, (row_number() OVER (PARTITION BY symbol ORDER BY day) - 1)::INT AS day_idx,
       strftime(day, '%Y-%m-%d') AS date_string
FROM spans WHERE isodow(day) <= 5
