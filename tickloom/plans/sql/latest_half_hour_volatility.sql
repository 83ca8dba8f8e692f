-- Realized volatility of each half hour of the latest traded date, and of the one before it.
WITH returns AS {{backward_returns}},
halves AS (
    SELECT symbol, date_string, min(timed) AS timed, sqrt(coalesce(sum(r2), 0)) AS actual
    FROM {{session_minutes}} SEMI JOIN returns traded USING (symbol, date_string)
    LEFT JOIN returns USING (symbol, date_string, timed)
    WHERE time_idx < 390 AND date_string = (SELECT max(date_string) FROM returns)
    GROUP BY symbol, date_string, time_idx // 30
)
SELECT *, lag(actual) OVER (PARTITION BY symbol ORDER BY timed) AS previous
FROM halves QUALIFY previous IS NOT NULL
