SELECT symbol, date_string, timed, z FROM {{ae_reconstruction}}
