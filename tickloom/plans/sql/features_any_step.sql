WITH series AS (
    SELECT regular.* REPLACE (
        minutes::VARCHAR AS session, 60 * minutes AS step, 390 // minutes AS last_idx
    )
    FROM {{regular_series}} regular, (VALUES (5), (30)) steps(minutes)
)
SELECT symbol, date_string, session::INT AS step_minutes, timed, features FROM {{series_features}}
