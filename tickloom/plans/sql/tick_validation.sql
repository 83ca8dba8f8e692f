WITH ticks AS (
    SELECT 'quotes' AS table_name, symbol, date_string, time, seq,
           bid_price > 0 AND ask_price > 0 AS priced, bid_size > 0 AND ask_size > 0 AS sized,
           bid_price > ask_price AS crossed, true AS coded
    FROM quotes
    UNION ALL
    SELECT 'order_events', symbol, date_string, time, seq, price > 0, book_change <> 0, false,
           side IN ('Buy', 'Sell')
               AND reason IN ('New Order', 'Changed', 'Cancelled', 'Filled', 'Partial Fill')
    FROM order_events
    UNION ALL
    SELECT 'trades', symbol, date_string, time, seq, price > 0, trade_size > 0, false, true
    FROM trades
), judged AS (
    SELECT table_name, date_string,
           CASE WHEN row_number() OVER (PARTITION BY table_name, symbol, date_string, seq) > 1
                    THEN 'repeat'
                WHEN strftime(timezone('America/New_York', time), '%Y-%m-%d') <> date_string
                    THEN 'wrong_day'
                WHEN priced IS NOT TRUE THEN 'bad_price'
                WHEN sized IS NOT TRUE THEN 'bad_size'
                WHEN crossed THEN 'crossed'
                WHEN coded IS NOT TRUE THEN 'bad_code'
                ELSE 'ok' END AS verdict
    FROM ticks
)
SELECT *, count(*) AS row_count FROM judged GROUP BY ALL
