SELECT symbol, date_string, timed, list(value ORDER BY feature_idx) AS x
FROM {{scaled_cells}} GROUP BY ALL
