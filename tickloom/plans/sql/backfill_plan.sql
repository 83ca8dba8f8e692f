WITH days AS (
    SELECT request_id,
           request_id = min(request_id) OVER (PARTITION BY symbol, timelenname, tsunit, date_string)
               AS is_new
    FROM {{dataset_manifest}}
)
SELECT request_id,
       CASE WHEN symbol IS NULL THEN 'bad_symbol'
            WHEN coalesce(datelenname, '') NOT IN ('1wk', '1mo', '2mo', '3mo', '4mo', '6mo')
                THEN 'bad_dates'
            WHEN coalesce(timelenname, '') NOT IN ('1h', '2h', 'morning', 'fullday')
                THEN 'bad_session'
            WHEN coalesce(tsunit, '') NOT IN ('HOUR', 'MINUTE', 'SECOND') THEN 'bad_unit'
            ELSE 'ok' END AS status,
       count(is_new) AS days_listed,
       count(is_new) FILTER (is_new OR force_overwrite) AS days_computed,
       count(is_new) FILTER (NOT is_new AND force_overwrite IS NOT TRUE) AS days_skipped
FROM dataset_requests LEFT JOIN days USING (request_id)
GROUP BY ALL
