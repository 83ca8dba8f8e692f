WITH cells AS (
    SELECT feature_idx, value, true AS is_real FROM {{scaled_cells}}
    UNION ALL
    SELECT unnest(range(149))::INT, unnest(y), false
    FROM {{decoded_points}} WHERE model_name = 'vae'
), gaps AS (
    SELECT *, sum(is_real::INT) OVER below / sum(is_real::INT) OVER feature
              - sum(1 - is_real::INT) OVER below / nullif(sum(1 - is_real::INT) OVER feature, 0)
                  AS gap
    FROM cells
    WINDOW feature AS (PARTITION BY feature_idx), below AS (PARTITION BY feature_idx ORDER BY value)
)
SELECT feature_idx, name,
       avg(value) FILTER (is_real) AS real_mean, avg(value) FILTER (NOT is_real) AS generated_mean,
       stddev_pop(value) FILTER (is_real) AS real_stddev,
       stddev_pop(value) FILTER (NOT is_real) AS generated_stddev, max(abs(gap)) AS ks_distance
FROM gaps JOIN {{feature_names}} USING (feature_idx)
GROUP BY ALL
