SELECT point_id, y IS NOT NULL AS valid, y
FROM latent_points LEFT JOIN (SELECT * FROM {{decoded_points}} WHERE model_name = 'ae')
    USING (point_id)
