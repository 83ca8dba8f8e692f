-- The listing venue's priced events in each series, with how far they lie behind the touch.
WITH events AS (
    SELECT symbol, date_string, session, seq, side, price, abs(book_change) AS volume,
           floor((epoch_us(time) - epoch_us(opens)) / (step * 1e6)) AS time_idx,
           CASE WHEN reason IN ('New Order', 'Changed') THEN 'New'
                WHEN reason IN ('Filled', 'Partial Fill') THEN 'Executed'
                WHEN reason = 'Cancelled' THEN 'Cancelled' END AS order_type
    FROM order_events JOIN series USING (symbol, date_string)
    WHERE venue = 'MAIN' AND price > 0 AND time_idx BETWEEN first_idx AND last_idx
)
SELECT events.*, timed, book_maxbid AS maxbid, book_minask AS minask,
       CASE side WHEN 'Buy' THEN book_maxbid::DECIMAL(30, 6) - price::DECIMAL(30, 6)
                 WHEN 'Sell' THEN price::DECIMAL(30, 6) - book_minask::DECIMAL(30, 6) END AS behind
FROM events JOIN {{series_book}} USING (symbol, date_string, session, time_idx)
