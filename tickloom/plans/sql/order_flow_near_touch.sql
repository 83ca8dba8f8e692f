WITH series AS {{regular_series}},
flow AS (
    PIVOT (SELECT symbol, date_string, timed, name, value FROM {{series_order_cells}})
    ON name IN (SELECT name FROM {{feature_names}} WHERE band >= 0 ORDER BY feature_idx)
    USING max(value)
)
SELECT symbol, date_string, timed, book_maxbid, book_minask, COLUMNS('^orders_')
FROM {{series_book}}
SEMI JOIN (SELECT * FROM {{all_ticks}} WHERE table_name <> 'trades') USING (symbol, date_string)
LEFT JOIN flow USING (symbol, date_string, timed)
