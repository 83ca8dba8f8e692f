SELECT feature_idx, name, avg(y - x) AS mean_error, avg(pow(y - x, 2)) AS mse,
       var_pop(x) AS variance,
       CASE WHEN min(x) < max(x) THEN 1 - mse / variance END AS explained
FROM (SELECT unnest(range(149))::INT AS feature_idx, unnest(x) AS x, unnest(y) AS y
      FROM {{ae_reconstruction}})
JOIN {{feature_names}} USING (feature_idx)
GROUP BY feature_idx, name
