-- The regular session of every symbol on the first week's weekdays and every weekday with a tick.
WITH days AS {{tick_days}},
dates AS (
    SELECT date_string FROM days
    UNION SELECT strftime(DATE '2018-04-01' + n::INT, '%Y-%m-%d') FROM range(8) week(n)
)
SELECT symbol, date_string, 'regular' AS session,
       timezone('America/New_York', (date_string || ' 09:30')::TIMESTAMP) AS opens,
       60 AS step, 0 AS first_idx, 390 AS last_idx
FROM (SELECT DISTINCT symbol FROM days), dates
WHERE isodow(date_string::DATE) <= 5
