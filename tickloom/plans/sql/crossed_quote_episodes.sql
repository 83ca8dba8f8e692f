WITH marked AS (
    SELECT DISTINCT *, coalesce(bid_price >= ask_price AND ask_price > 0, false) AS crossed
    FROM quotes
), runs AS (
    SELECT *, count(*) FILTER (NOT crossed) OVER day AS run, lead(time) OVER day AS next_time
    FROM marked WINDOW day AS (PARTITION BY symbol, date_string ORDER BY time, seq)
)
SELECT symbol, date_string, first(seq ORDER BY time, seq) AS first_seq, min(time) AS started,
       last(next_time ORDER BY time, seq) AS ended, count(*) AS quote_count,
       max(bid_price - ask_price) AS max_overlap
FROM runs WHERE crossed GROUP BY symbol, date_string, run
