-- The mid price of each session minute's last two-sided quote.
SELECT symbol, date_string, timed, last(mid ORDER BY time) AS close
FROM (SELECT *, date_trunc('minute', time) AS timed FROM {{standing_quotes}})
SEMI JOIN {{session_minutes}} USING (symbol, date_string, timed)
GROUP BY ALL
