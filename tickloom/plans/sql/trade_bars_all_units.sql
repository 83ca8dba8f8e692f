SELECT symbol, date_string, tsunit, to_timestamp(epoch_us(time) // 1000000 // step * step) AS timed,
       first(price ORDER BY time, seq) AS open_price, max(price) AS high_price,
       min(price) AS low_price, last(price ORDER BY time, seq) AS close_price,
       count(*) AS trade_count, coalesce(sum(trade_size), 0)::BIGINT AS volume,
       sum(trade_size * price) / nullif(sum(trade_size), 0) AS vwap
FROM trades, (VALUES ('SECOND', 1), ('MINUTE', 60), ('HOUR', 3600)) units(tsunit, step)
WHERE price > 0
GROUP BY ALL
