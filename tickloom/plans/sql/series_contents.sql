-- What a feature store holds for each day and family of the series.
WITH stored AS (
    SELECT symbol, date_string, session, unnest(['orders', 'trades']) AS family,
           unnest([features[1:128], features[129:149]]) AS part
    FROM {{series_features}}
)
SELECT symbol, date_string, session, family, count(*) AS buckets,
       sum(list_count(part))::BIGINT AS filled_values,
       coalesce(sum(list_sum(list_transform(part, lambda v: abs(v)))), 0) AS abs_sum
FROM stored GROUP BY ALL
