WITH minutes AS (
    SELECT symbol, date_string, date_trunc('minute', time) AS timed,
           sum(pow(logreturn, 2)) AS variance, count(*) AS trade_count
    FROM {{trade_changes}} GROUP BY ALL
)
SELECT date_string,
       (row_number() OVER (PARTITION BY date_string
           ORDER BY round(variance, 12) DESC, symbol, timed))::INT
           AS rank_no,
       symbol, timed, variance, trade_count
FROM minutes SEMI JOIN {{session_minutes}} USING (symbol, date_string, timed)
WHERE variance IS NOT NULL
QUALIFY rank_no <= 20
