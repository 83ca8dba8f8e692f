SELECT symbol, date_string, seq, time,
       strftime(timezone('America/New_York', time), '%H:%M:%S') AS local_time,
       to_timestamp(floor((epoch(time) - 1800) / 3600) * 3600 + 1800) AS hour_bucket,
       date_trunc('minute', time) AS minute_bucket, date_trunc('second', time) AS second_bucket
FROM trades
