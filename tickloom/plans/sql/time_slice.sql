WITH parsed AS (
    SELECT *, list_transform([bound0, bound1], lambda text: CASE WHEN regexp_full_match(text,
        '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))')
        THEN TRY_CAST(text AS TIMESTAMPTZ) END) AS bounds
    FROM time_slices
), checked AS (
    SELECT *, CASE WHEN bounds[1] IS NULL OR (bound1 IS NOT NULL AND bounds[2] IS NULL) THEN
               'bad_bound'
                   WHEN bounds[2] <= bounds[1] THEN 'bad_range' ELSE 'ok' END AS status
    FROM parsed
), ticks AS (
    SELECT symbol, date_string, time, 'quote' AS kind, NULL AS size FROM quotes
    UNION ALL SELECT symbol, date_string, time, 'order', NULL FROM order_events
    UNION ALL SELECT symbol, date_string, time, 'trade', trade_size FROM trades
), held AS (
    SELECT slice_id, kind, size FROM checked JOIN ticks USING (symbol, date_string)
    WHERE CASE WHEN bound1 IS NULL THEN time < bounds[1]
        ELSE bounds[1] <= time AND time < bounds[2] END
)
SELECT slice_id, status,
       CASE status WHEN 'ok' THEN count(*) FILTER (kind = 'quote') END AS quote_count,
       CASE status WHEN 'ok' THEN count(*) FILTER (kind = 'order') END AS order_count,
       CASE status WHEN 'ok' THEN count(*) FILTER (kind = 'trade') END AS trade_count,
       CASE status WHEN 'ok' THEN coalesce(sum(size), 0)::BIGINT END AS volume
FROM checked LEFT JOIN held USING (slice_id)
GROUP BY slice_id, status
