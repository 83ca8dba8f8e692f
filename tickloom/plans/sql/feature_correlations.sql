WITH cells AS {{scaled_cells}},
centred AS MATERIALIZED (
    SELECT feature_idx, min(value) < max(value) AS varies,
           list(value - mean ORDER BY symbol, date_string, timed) AS column_values
    FROM cells JOIN (SELECT feature_idx, avg(value) AS mean FROM cells GROUP BY ALL)
        USING (feature_idx)
    GROUP BY ALL
), named AS (SELECT * FROM centred JOIN {{feature_names}} USING (feature_idx))
SELECT a.feature_idx AS idx_a, b.feature_idx AS idx_b, a.name AS name_a, b.name AS name_b,
       CASE WHEN a.varies AND b.varies THEN list_cosine_similarity(a.column_values,
           b.column_values) END
           AS correlation
FROM named a, named b WHERE b.feature_idx - a.feature_idx > 0
