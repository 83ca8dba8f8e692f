WITH spans(datelenname, last_day) AS (VALUES
    ('1wk', DATE '2018-04-08'), ('1mo', DATE '2018-05-01'), ('2mo', DATE '2018-06-01'),
    ('3mo', DATE '2018-07-01'), ('4mo', DATE '2018-08-01'), ('6mo', DATE '2018-10-01')
), listed AS (
    SELECT *, unnest(generate_series(DATE '2018-04-01', last_day, INTERVAL 1 DAY)) AS day
    FROM dataset_requests JOIN spans USING (datelenname)
    WHERE symbol IS NOT NULL AND timelenname IN ('1h', '2h', 'morning', 'fullday')
      AND tsunit IN ('HOUR', 'MINUTE', 'SECOND')
)
SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY day) - 1)::INT AS day_idx,
       strftime(day, '%Y-%m-%d') AS date_string, symbol, timelenname, tsunit
FROM listed WHERE isodow(day) <= 5
