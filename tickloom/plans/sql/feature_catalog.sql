SELECT feature_idx, family, name, label, count(value) AS filled_rows
FROM {{feature_names}} LEFT JOIN {{feature_cells}} USING (feature_idx)
GROUP BY ALL
