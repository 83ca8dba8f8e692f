-- Trade features of every bucket that holds a priced trade.
SELECT symbol, date_string, session,
       floor((epoch_us(time) - epoch_us(opens)) / (step * 1e6)) AS time_idx,
       count(*) AS trades_count,
       avg(quantity) AS trades_mean_quantity,
       avg(price) AS trades_mean_price,
       avg(price_diff2) AS trades_mean_price_diff2,
       avg(logreturn) AS trades_mean_logreturn,
       stddev_samp(quantity) AS trades_stddev_quantity,
       stddev_samp(price) AS trades_stddev_price,
       stddev_samp(price_diff2) AS trades_stddev_price_diff2,
       stddev_samp(logreturn) AS trades_stddev_logreturn,
       min(quantity) AS trades_min_quantity,
       min(price) AS trades_min_price,
       min(price_diff2) AS trades_min_price_diff2,
       min(logreturn) AS trades_min_logreturn,
       max(quantity) AS trades_max_quantity,
       max(price) AS trades_max_price,
       max(price_diff2) AS trades_max_price_diff2,
       max(logreturn) AS trades_max_logreturn,
       sum(price_diff2) AS trades_sum_price_diff2,
       sum(quantity * price) / nullif(sum(quantity), 0) AS trades_vol_weighted_price,
       sum(quantity * price_diff2) / nullif(sum(quantity), 0) AS trades_vol_weighted_price_diff2,
       sum(quantity * logreturn) / nullif(sum(quantity), 0) AS trades_vol_weighted_logreturn
FROM {{trade_changes}} JOIN series USING (symbol, date_string)
WHERE time_idx BETWEEN first_idx AND last_idx
GROUP BY ALL
