WITH quoting AS (
    SELECT symbol, date_string, count(*) AS quoted, avg(ask_price - bid_price) AS mean_spread
    FROM quotes WHERE 0 < bid_price AND bid_price <= ask_price GROUP BY ALL
), flow AS (
    SELECT symbol, date_string, count(*) AS ordered,
           count(*) FILTER (reason = 'Cancelled') AS cancelled
    FROM {{scan_order_events}} GROUP BY ALL
), trading AS (
    SELECT symbol, date_string, count(*) AS traded, sum(quantity)::BIGINT AS shares,
           sum(quantity * price) / nullif(sum(quantity), 0) AS vwap,
           first(price ORDER BY row_no) AS open_price, last(price ORDER BY row_no) AS close_price,
           sum(price_diff2) AS realized_variance
    FROM {{trade_changes}} GROUP BY ALL
)
SELECT symbol, date_string, coalesce(quoted, 0) AS quote_count, mean_spread,
       coalesce(ordered, 0) AS order_count, coalesce(cancelled, 0) AS cancel_count,
       coalesce(traded, 0) AS trade_count, coalesce(shares, 0) AS volume, vwap, open_price,
       close_price, realized_variance, coalesce(ordered, 0) / traded AS orders_per_trade
FROM {{tick_days}}
LEFT JOIN quoting USING (symbol, date_string)
LEFT JOIN flow USING (symbol, date_string)
LEFT JOIN trading USING (symbol, date_string)
