WITH unquoted AS (
    SELECT *, time_idx - row_number() OVER (PARTITION BY symbol, date_string ORDER BY time_idx)
               AS run
    FROM {{session_minutes}} ANTI JOIN {{scan_quotes}} USING (symbol, date_string, timed)
)
SELECT symbol, date_string, min(timed) AS gap_start, count(*) AS minute_count,
       CASE WHEN count(*) = 391 THEN 'whole_day' WHEN min(time_idx) = 0 THEN 'leading'
            WHEN max(time_idx) = 390 THEN 'trailing' ELSE 'inner' END AS kind,
       CASE kind WHEN 'whole_day' THEN NULL WHEN 'leading' THEN max(timed) + INTERVAL 1 MINUTE
                 ELSE min(timed) - INTERVAL 1 MINUTE END AS source_timed
FROM unquoted GROUP BY symbol, date_string, run
