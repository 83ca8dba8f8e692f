-- Priced trades with their squared log return since the trade before.
SELECT *, row_number() OVER day AS row_no, pow(ln(price / lag(price) OVER day), 2) AS r2
FROM {{scan_trades}} WINDOW day AS (PARTITION BY symbol, date_string ORDER BY time, seq)
