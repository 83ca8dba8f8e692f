WITH cells AS (
    SELECT point_id, unnest(range(149)) AS feature_idx, unnest(y) AS y
    FROM {{decoded_points}} WHERE model_name = 'vae'
), unscaled AS (
    SELECT point_id, list(low + (y + 1) * (high - low) / 2 ORDER BY feature_idx) AS features
    FROM cells JOIN (SELECT DISTINCT feature_idx, low, high FROM {{filled_cells}})
        USING (feature_idx)
    GROUP BY ALL
)
SELECT point_id, features IS NOT NULL AS valid, features
FROM latent_points LEFT JOIN unscaled USING (point_id)
