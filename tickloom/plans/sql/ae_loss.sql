SELECT symbol, date_string, timed, pow(list_distance(x, y), 2) AS loss,
       avg(loss) OVER () AS mean_loss
FROM {{ae_reconstruction}}
