-- Book features of every bucket, copied from its source bucket where it has no quote.
WITH bars AS {{series_quote_bars}},
sourced AS (
    SELECT g.*,
           coalesce(max(b.time_idx) OVER (day ORDER BY g.time_idx), min(b.time_idx) OVER day)
               AS source_idx
    FROM {{series_grid}} g
    LEFT JOIN bars b USING (symbol, date_string, session, time_idx)
    WINDOW day AS (PARTITION BY g.symbol, g.date_string, g.session)
)
SELECT * FROM sourced
LEFT JOIN (SELECT * RENAME (time_idx AS source_idx) FROM bars)
    USING (symbol, date_string, session, source_idx)
