-- Every feature value with missing ones filled, beside its feature's range.
WITH cells AS {{feature_cells}},
fills AS (
    SELECT feature_idx,
           CASE WHEN feature_idx BETWEEN 32 AND 128 THEN 0
                WHEN min(value) = max(value) THEN min(value) ELSE avg(value) END AS fill
    FROM cells GROUP BY feature_idx
), filled AS (
    SELECT * REPLACE (coalesce(value, fill) AS value) FROM cells JOIN fills USING (feature_idx)
)
SELECT * FROM filled
JOIN (SELECT feature_idx, min(value) AS low, max(value) AS high FROM filled GROUP BY ALL)
    USING (feature_idx)
