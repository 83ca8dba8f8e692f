-- Book features of every bucket that holds a quote.
SELECT symbol, date_string, session,
       floor((epoch_us(time) - epoch_us(opens)) / (step * 1e6)) AS time_idx,
       first(bid_price ORDER BY row_no) AS book_first_bid_price,
       first(ask_price ORDER BY row_no) AS book_first_ask_price,
       first(spread ORDER BY row_no) AS book_first_spread,
       first(mid_price ORDER BY row_no) AS book_first_mid_price,
       first(weighted_price ORDER BY row_no) AS book_first_weighted_price,
       last(bid_price ORDER BY row_no) AS book_last_bid_price,
       last(ask_price ORDER BY row_no) AS book_last_ask_price,
       last(spread ORDER BY row_no) AS book_last_spread,
       last(mid_price ORDER BY row_no) AS book_last_mid_price,
       last(weighted_price ORDER BY row_no) AS book_last_weighted_price,
       max(bid_price) AS book_max_bid_price,
       max(ask_price) AS book_max_ask_price,
       max(spread) AS book_max_spread,
       max(mid_price) AS book_max_mid_price,
       max(weighted_price) AS book_max_weighted_price,
       min(bid_price) AS book_min_bid_price,
       min(ask_price) AS book_min_ask_price,
       min(spread) AS book_min_spread,
       min(mid_price) AS book_min_mid_price,
       min(weighted_price) AS book_min_weighted_price,
       sum(mid_price_diff2) AS book_sum_mid_price_diff2,
       sum(weighted_price_diff2) AS book_sum_weighted_price_diff2,
       avg(mid_price_diff2) AS book_mean_mid_price_diff2,
       avg(mid_price_logreturn) AS book_mean_mid_price_logreturn,
       avg(weighted_price_diff2) AS book_mean_weighted_price_diff2,
       avg(weighted_price_logreturn) AS book_mean_weighted_price_logreturn,
       stddev_samp(mid_price_diff2) AS book_stddev_mid_price_diff2,
       stddev_samp(mid_price_logreturn) AS book_stddev_mid_price_logreturn,
       stddev_samp(weighted_price_diff2) AS book_stddev_weighted_price_diff2,
       stddev_samp(weighted_price_logreturn) AS book_stddev_weighted_price_logreturn,
       first(bid_price ORDER BY row_no) AS book_maxbid,
       first(ask_price ORDER BY row_no) AS book_minask
FROM {{quote_changes}} JOIN series USING (symbol, date_string)
WHERE time_idx BETWEEN first_idx AND last_idx
GROUP BY ALL
