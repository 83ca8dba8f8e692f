-- One row per session minute and feature.
SELECT symbol, date_string, timed, unnest(range(149))::INT AS feature_idx, unnest(features) AS value
FROM {{feature_vectors}}
