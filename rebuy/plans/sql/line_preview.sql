-- First five raw lines by time, then every column, nulls first.
SELECT invoice, stock_code, description, quantity, invoice_ts, price, customer_id, country
FROM invoice_lines
ORDER BY invoice_ts ASC NULLS FIRST, invoice ASC NULLS FIRST, stock_code ASC NULLS FIRST, description ASC NULLS FIRST,
         quantity ASC NULLS FIRST, price ASC NULLS FIRST, customer_id ASC NULLS FIRST, country ASC NULLS FIRST
LIMIT 5
