-- Every requested symbol, session, unit and date, shaped like regular_series.
WITH sessions(timelenname, clock, minutes) AS (VALUES
    ('1h', '10:00', 60), ('2h', '10:00', 120), ('morning', '09:30', 150), ('fullday', '09:30', 390)
), units(tsunit, step) AS (VALUES ('HOUR', 3600), ('MINUTE', 60), ('SECOND', 1))
SELECT DISTINCT symbol, date_string, timelenname, tsunit, timelenname || tsunit AS session,
       timezone('America/New_York', (date_string || ' ' || clock)::TIMESTAMP) AS opens,
       step, 0 AS first_idx, minutes * 60 // step AS last_idx
FROM {{dataset_manifest}} JOIN sessions USING (timelenname) JOIN units USING (tsunit)
