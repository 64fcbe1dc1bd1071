-- Percent of null (or NaN) values per raw column.
SELECT column_name, 100.0 * missing / (SELECT count(*) FROM invoice_lines) AS null_pct
FROM (VALUES
  ('invoice', (SELECT count(*) FROM invoice_lines WHERE invoice IS NULL)),
  ('stock_code', (SELECT count(*) FROM invoice_lines WHERE stock_code IS NULL)),
  ('description', (SELECT count(*) FROM invoice_lines WHERE description IS NULL)),
  ('quantity', (SELECT count(*) FROM invoice_lines WHERE quantity IS NULL)),
  ('invoice_ts', (SELECT count(*) FROM invoice_lines WHERE invoice_ts IS NULL)),
  ('price', (SELECT count(*) FROM invoice_lines WHERE price IS NULL OR isnan(price))),
  ('customer_id', (SELECT count(*) FROM invoice_lines WHERE customer_id IS NULL)),
  ('country', (SELECT count(*) FROM invoice_lines WHERE country IS NULL))
) AS t(column_name, missing)
