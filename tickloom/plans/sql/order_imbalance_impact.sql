WITH closes AS {{minute_closes}},
observed AS (
    SELECT symbol, round(close - before, 6) AS y, coalesce(net_shares, 0) AS x
    FROM closes
    JOIN (SELECT symbol, date_string, timed + INTERVAL 1 MINUTE AS timed, close AS before FROM
        closes)
        USING (symbol, date_string, timed)
    LEFT JOIN {{net_new_orders}} USING (symbol, date_string, timed)
)
SELECT symbol, count(*) AS n,
       CASE WHEN count(DISTINCT x) > 1 THEN covar_pop(x, y) / var_pop(x) END AS slope,
       avg(y) - slope * avg(x) AS intercept,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN pow(corr(x, y), 2) END
           AS r_squared
FROM observed GROUP BY symbol
