-- Every minute's input, latent state and reconstruction under the stored autoencoder.
WITH net AS (SELECT * FROM {{networks}} WHERE model_name = 'ae'),
hidden AS MATERIALIZED (
    SELECT i.*, [tanh(u.bias + list_inner_product(u.weights, x)) FOR u IN enc_hidden] AS h
    FROM {{model_inputs}} i, net
), states AS MATERIALIZED (
    SELECT hidden.*, [u.bias + list_inner_product(u.weights, h) FOR u IN mean_head] AS z
    FROM hidden, net
), decoding AS MATERIALIZED (
    SELECT states.*, [tanh(u.bias + list_inner_product(u.weights, z)) FOR u IN dec_hidden] AS g
    FROM states, net
)
SELECT symbol, date_string, timed, x, z,
       [tanh(u.bias + list_inner_product(u.weights, g)) FOR u IN dec_out] AS y
FROM decoding, net
