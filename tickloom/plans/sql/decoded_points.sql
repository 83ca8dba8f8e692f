-- What each valid latent point decodes to under each stored model.
WITH usable AS MATERIALIZED (SELECT * FROM latent_points WHERE len(z) = 64 AND list_count(z) = 64),
nets AS {{networks}},
decoding AS MATERIALIZED (
    SELECT point_id, model_name,
           [tanh(u.bias + list_inner_product(u.weights, z)) FOR u IN dec_hidden] AS g
    FROM usable, nets
)
SELECT point_id, model_name,
       list(tanh(bias + list_inner_product(weights, g)) ORDER BY unit_idx) AS y
FROM decoding JOIN model_weights USING (model_name) WHERE layer = 'dec_out'
GROUP BY ALL
