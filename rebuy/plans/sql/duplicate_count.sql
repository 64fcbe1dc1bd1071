-- Raw rows and rows repeating an earlier row on all columns (nulls equal).
SELECT CAST(sum(n) AS BIGINT) AS rows, CAST(sum(n) - count(*) AS BIGINT) AS duplicates
FROM (SELECT count(*) AS n FROM invoice_lines GROUP BY invoice, stock_code, description, quantity, invoice_ts, price, customer_id, country)
