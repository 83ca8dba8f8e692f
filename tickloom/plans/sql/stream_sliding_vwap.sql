SELECT symbol, date_string, date_trunc('minute', time) - to_minutes(back) AS window_start,
       count(*) AS trade_count, sum(trade_size)::BIGINT AS volume,
       sum(trade_size * price) / sum(trade_size) AS vwap
FROM (SELECT DISTINCT * FROM trades WHERE price > 0 AND trade_size > 0), range(5) minutes(back)
GROUP BY ALL
