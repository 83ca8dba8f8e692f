WITH cells AS {{scaled_cells}},
moments AS (
    SELECT d.date_string, feature_idx,
           avg(value) FILTER (c.date_string = d.date_string) AS day_mean,
           avg(value) FILTER (c.date_string < d.date_string) AS past_mean,
           stddev_pop(value) FILTER (c.date_string < d.date_string) AS past_stddev
    FROM cells c, (SELECT DISTINCT date_string FROM {{tick_days}}) d
    GROUP BY ALL
)
SELECT date_string, feature_idx, name, day_mean, past_mean, past_stddev,
       CASE WHEN past_stddev >= 1e-6 THEN (day_mean - past_mean) / past_stddev END AS shift
FROM moments JOIN {{feature_names}} USING (feature_idx)
