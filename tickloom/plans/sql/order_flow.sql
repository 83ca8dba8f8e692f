PIVOT (
    WITH series AS {{regular_series}}
    SELECT symbol, date_string, timed, name, value FROM {{series_order_cells}} WHERE band IS NULL
) ON name IN (
    SELECT name FROM {{feature_names}} WHERE family = 'orders' AND band IS NULL ORDER BY feature_idx
) USING max(value)
