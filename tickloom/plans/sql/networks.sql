-- One row per model, with each layer as the list of its units.
SELECT model_name,
       list(unit ORDER BY unit_idx) FILTER (layer = 'enc_hidden') AS enc_hidden,
       list(unit ORDER BY unit_idx) FILTER (layer IN ('enc_z', 'z_mean')) AS mean_head,
       list(unit ORDER BY unit_idx) FILTER (layer = 'z_log_var') AS variance_head,
       list(unit ORDER BY unit_idx) FILTER (layer = 'dec_hidden') AS dec_hidden,
       list(unit ORDER BY unit_idx) FILTER (layer = 'dec_out') AS dec_out
FROM (SELECT *, {'bias': bias, 'weights': weights} AS unit FROM model_weights)
GROUP BY ALL
