WITH minutes AS (
    SELECT symbol, date_string, timed, coalesce(sum(quantity) FILTER (quantity > 0), 0) AS volume
    FROM {{session_minutes}} LEFT JOIN {{scan_trades}} USING (symbol, date_string, timed)
    GROUP BY ALL
), means AS (
    SELECT symbol, strftime(timezone('America/New_York', timed), '%H:%M') AS local_minute,
           count(*) AS day_count, avg(volume) AS mean_volume, avg(volume / total) AS mean_share
    FROM (SELECT *, sum(volume) OVER (PARTITION BY symbol, date_string) AS total FROM minutes)
    WHERE total > 0 GROUP BY ALL
)
SELECT *, sum(mean_share) OVER (PARTITION BY symbol ORDER BY local_minute) AS cumulative_share
FROM means
