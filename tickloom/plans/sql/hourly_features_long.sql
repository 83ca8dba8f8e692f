WITH series AS (SELECT * REPLACE (3600 AS step, 6 AS last_idx) FROM {{regular_series}}),
cells AS (
    SELECT symbol, date_string, timed, unnest(range(149))::INT AS feature_idx,
           unnest(features) AS value
    FROM {{series_features}}
)
SELECT symbol, date_string, timed, feature_idx, name, value
FROM cells JOIN {{feature_names}} USING (feature_idx)
