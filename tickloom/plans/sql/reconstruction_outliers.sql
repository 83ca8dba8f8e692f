WITH errors AS (
    SELECT symbol, date_string, timed,
           [pow(pair[1] - pair[2], 2) FOR pair IN list_zip(x, y)] AS squares
    FROM {{ae_reconstruction}}
), ranked AS (
    SELECT *, list_sum(squares) AS loss, list_max(squares) AS worst_error,
           row_number() OVER (PARTITION BY symbol ORDER BY round(loss, 6) DESC, date_string, timed)
               AS rank_no
    FROM errors QUALIFY rank_no <= 10
)
SELECT symbol, rank_no::INT AS rank_no, date_string, timed, loss, name AS worst_feature, worst_error
FROM ranked JOIN {{feature_names}} ON feature_idx = list_position(squares, worst_error) - 1
