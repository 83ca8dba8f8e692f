WITH late AS (
    SELECT DISTINCT symbol, date_string, family, 2 AS run
    FROM (
        SELECT symbol, date_string, load_date, 'orders' AS family FROM quotes
        UNION ALL SELECT symbol, date_string, load_date, 'orders' FROM order_events
        UNION ALL SELECT symbol, date_string, load_date, 'trades' FROM trades
    )
    WHERE load_date > date_string::DATE
)
SELECT symbol, date_string, family, coalesce(run, 1) AS written_by, buckets, filled_values, abs_sum
FROM {{feature_backfill}} LEFT JOIN late USING (symbol, date_string, family)
