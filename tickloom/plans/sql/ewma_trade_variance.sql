WITH returns AS {{backward_returns}},
days AS (SELECT symbol, date_string, list(r2 ORDER BY row_no) AS squares FROM returns GROUP BY ALL),
minutes AS (
    SELECT symbol, date_string, timed, count(*) AS trade_count, max(row_no) AS last_row
    FROM returns GROUP BY ALL
)
SELECT symbol, date_string, timed, trade_count,
       list_reduce(squares[1:last_row], lambda v, r2: coalesce(0.94 * v + 0.06 * r2, r2))
           AS variance
FROM minutes JOIN days USING (symbol, date_string)
