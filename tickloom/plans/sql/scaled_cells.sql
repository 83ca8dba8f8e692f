-- Every feature value filled and scaled.
SELECT symbol, date_string, timed, feature_idx,
       CASE WHEN high > low THEN 2 * (value - low) / (high - low) - 1 ELSE 0 END AS value
FROM {{filled_cells}}
