-- Position, type and non-null count of each raw column.
SELECT column_name, CAST(position AS INTEGER) AS position, data_type, CAST(non_null AS BIGINT) AS non_null,
       CAST((SELECT count(*) FROM invoice_lines) AS BIGINT) AS rows
FROM (VALUES
  ('invoice', 1, 'string', (SELECT count(invoice) FROM invoice_lines)),
  ('stock_code', 2, 'string', (SELECT count(stock_code) FROM invoice_lines)),
  ('description', 3, 'string', (SELECT count(description) FROM invoice_lines)),
  ('quantity', 4, 'bigint', (SELECT count(quantity) FROM invoice_lines)),
  ('invoice_ts', 5, 'timestamp_ntz', (SELECT count(invoice_ts) FROM invoice_lines)),
  ('price', 6, 'double', (SELECT count(price) FROM invoice_lines)),
  ('customer_id', 7, 'bigint', (SELECT count(customer_id) FROM invoice_lines)),
  ('country', 8, 'string', (SELECT count(country) FROM invoice_lines))
) AS t(column_name, position, data_type, non_null)
