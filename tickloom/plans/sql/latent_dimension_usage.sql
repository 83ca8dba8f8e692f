SELECT dim_idx, avg(m) AS mean_z, var_pop(m) AS variance_z, avg(exp(v)) AS mean_noise,
       avg(-0.5 * (1 + v - m * m - exp(v))) AS mean_kl
FROM (SELECT unnest(range(64))::INT AS dim_idx, unnest(z_mean) AS m, unnest(z_log_var) AS v
      FROM {{vae_encode}})
GROUP BY ALL
