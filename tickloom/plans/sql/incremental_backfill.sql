SELECT symbol, date_string, family,
       CASE WHEN date_string BETWEEN '2018-04-01' AND '2018-04-08' THEN 1 ELSE 2 END AS written_by,
       buckets, filled_values, abs_sum
FROM {{feature_backfill}}
