WITH gaps AS (
    SELECT *, epoch_us(time) - lag(epoch_us(time)) OVER day AS gap
    FROM {{scan_order_events}} WINDOW day AS (PARTITION BY symbol, date_string ORDER BY time)
), runs AS (
    SELECT *, count(*) FILTER (gap > 2000000) OVER day AS run
    FROM gaps WINDOW day AS (PARTITION BY symbol, date_string ORDER BY time)
)
SELECT symbol, date_string, min(time) AS started, max(time) AS ended, count(*) AS event_count,
       count(*) FILTER (reason = 'Cancelled') AS cancel_count,
       coalesce(sum(abs(book_change)), 0)::BIGINT AS volume
FROM runs GROUP BY symbol, date_string, run HAVING count(*) >= 5
