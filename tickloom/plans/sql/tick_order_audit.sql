WITH measured AS (
    SELECT *, count(*) OVER (PARTITION BY table_name, symbol, date_string, time) AS sharing,
           greatest(0, max(epoch_us(time)) OVER (
               PARTITION BY table_name, symbol, date_string ORDER BY seq
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - epoch_us(time)) AS delay
    FROM (SELECT DISTINCT * FROM {{all_ticks}})
)
SELECT table_name, symbol, date_string, count(*) AS ticks, count(*) FILTER (sharing > 1) AS tied,
       count(*) FILTER (delay > 0) AS out_of_order, max(delay) AS max_delay_us,
       count(*) FILTER (load_date > date_string::DATE) AS late_loaded
FROM measured GROUP BY ALL
