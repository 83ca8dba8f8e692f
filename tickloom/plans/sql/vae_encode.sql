WITH net AS (SELECT * FROM {{networks}} WHERE model_name = 'vae'),
hidden AS MATERIALIZED (
    SELECT i.*, [tanh(u.bias + list_inner_product(u.weights, x)) FOR u IN enc_hidden] AS h
    FROM {{model_inputs}} i, net
)
SELECT symbol, date_string, timed,
       [u.bias + list_inner_product(u.weights, h) FOR u IN mean_head] AS z_mean,
       [u.bias + list_inner_product(u.weights, h) FOR u IN variance_head] AS z_log_var
FROM hidden, net
