-- The regular session by minute for every symbol-day. The statements named series_* read a table
-- `series` of this shape, which the statement that uses them defines.
SELECT symbol, date_string, 'regular' AS session,
       timezone('America/New_York', (date_string || ' 09:30')::TIMESTAMP) AS opens,
       60 AS step, 0 AS first_idx, 390 AS last_idx
FROM {{tick_days}}
