WITH listed AS (
    SELECT *, (row_number() OVER (PARTITION BY symbol ORDER BY date_string) - 1)::INT AS day_idx
    FROM (
        SELECT symbol, date_string FROM quotes
        INTERSECT SELECT symbol, date_string FROM order_events
        INTERSECT SELECT symbol, date_string FROM trades
    )
    WHERE isodow(date_string::DATE) <= 5
), contents AS (
    SELECT symbol, date_string, date_string BETWEEN '2018-04-01' AND '2018-04-08' AS first_week,
           max(buckets) AS minutes, sum(filled_values)::BIGINT AS filled, sum(abs_sum) AS total
    FROM {{feature_backfill}} GROUP BY ALL
)
SELECT symbol, date_string, if(first_week, 1, 2) AS written_by, day_idx,
       if(day_idx IS NULL, 0, minutes) AS buckets,
       if(day_idx IS NULL, 0, filled) AS filled_values,
       if(day_idx IS NULL, 0, total) AS abs_sum
FROM contents LEFT JOIN listed USING (symbol, date_string)
WHERE first_week OR day_idx IS NOT NULL
