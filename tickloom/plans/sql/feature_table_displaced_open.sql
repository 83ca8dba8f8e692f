WITH series AS (SELECT * REPLACE (1 AS first_idx) FROM {{regular_series}})
SELECT * EXCLUDE (session, time_idx, features)
         REPLACE (timed + to_milliseconds((time_idx = 0)::INT) AS timed)
FROM {{series_features}}
