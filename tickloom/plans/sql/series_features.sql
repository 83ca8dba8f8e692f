-- All features of every bucket: two arrays, the trade columns, and the whole vector.
WITH flow AS (
    SELECT symbol, date_string, session, timed, list(value ORDER BY feature_idx) AS flow
    FROM {{series_order_cells}} GROUP BY ALL
), joined AS (
    SELECT symbol, date_string, session, time_idx::INT AS time_idx, timed,
           list_value(*COLUMNS('^book_')) AS book,
           coalesce(flow, list_resize([]::BIGINT[], 96)) AS orders,
           COLUMNS('^trades_')
    FROM {{series_book}}
    LEFT JOIN flow USING (symbol, date_string, session, timed)
    LEFT JOIN {{series_trade_bars}} USING (symbol, date_string, session, time_idx)
)
SELECT *, list_concat(book, orders::DOUBLE[], list_value(*COLUMNS('^trades_'))) AS features
FROM joined
