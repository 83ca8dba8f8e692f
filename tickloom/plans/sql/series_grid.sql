-- Every bucket of every series.
SELECT symbol, date_string, session, time_idx::INT AS time_idx,
       opens + to_seconds(time_idx * step) AS timed
FROM (SELECT *, unnest(range(last_idx + 1)) AS time_idx FROM series)
