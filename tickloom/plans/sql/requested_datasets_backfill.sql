WITH requested AS {{requested_series}},
series AS (SELECT * FROM requested SEMI JOIN {{tick_days}} USING (symbol, date_string)),
wanted AS (SELECT *, unnest(['orders', 'trades']) AS family FROM requested)
SELECT symbol, timelenname, tsunit, date_string, family,
       coalesce(buckets, last_idx + 1) AS buckets, coalesce(filled_values, 0) AS filled_values,
       coalesce(abs_sum, 0) AS abs_sum
FROM wanted LEFT JOIN {{series_contents}} USING (symbol, date_string, session, family)
