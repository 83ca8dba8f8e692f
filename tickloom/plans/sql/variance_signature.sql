WITH standing AS {{standing_quotes}},
instants AS (
    SELECT symbol, date_string, step_seconds,
           epoch_us(opens) + 1000000 * unnest(range(0, 23401, step_seconds)) AS instant
    FROM {{regular_series}} SEMI JOIN standing USING (symbol, date_string),
         unnest([1, 10, 60, 300, 1800]) steps(step_seconds)
), moves AS (
    SELECT i.*,
           mid - lag(mid) OVER (PARTITION BY i.symbol, i.date_string, step_seconds
               ORDER BY instant) AS move
    FROM instants i
    ASOF LEFT JOIN standing q
        ON i.symbol = q.symbol AND i.date_string = q.date_string AND i.instant >= epoch_us(q.time)
)
SELECT symbol, date_string, step_seconds, count(move) AS return_count,
       coalesce(sum(move * move), 0) AS realized_variance
FROM moves GROUP BY ALL
