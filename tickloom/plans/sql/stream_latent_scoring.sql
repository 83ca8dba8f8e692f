SELECT symbol, date_string, timed, z, pow(list_distance(x, y), 2) AS loss FROM {{ae_reconstruction}}
