WITH states AS MATERIALIZED (
    SELECT * REPLACE (z::DOUBLE[64] AS z), max(date_string) OVER (PARTITION BY symbol) AS latest
    FROM {{ae_encode}}
), pairs AS (
    SELECT q.symbol, q.date_string, q.timed, c.date_string AS match_date, c.timed AS match_timed,
           pow(array_distance(q.z, c.z), 2) AS distance2
    FROM states q JOIN states c USING (symbol)
    WHERE q.date_string = q.latest AND c.date_string < c.latest
)
SELECT symbol, date_string, timed,
       (row_number() OVER (PARTITION BY symbol, timed
                           ORDER BY round(distance2, 9), match_date, match_timed))::INT AS rank_no,
       match_date, match_timed, distance2
FROM pairs QUALIFY rank_no <= 3
