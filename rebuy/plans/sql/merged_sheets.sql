-- Workbook lines as often as the sheet that has them most often holds them.
WITH lines AS (
{workbook_ingest}
),
plain AS (
  SELECT * REPLACE (regexp_replace(invoice, '\.0$', '') AS invoice, regexp_replace(country, '^\s+|\s+$', '', 'g') AS country)
  FROM lines
),
counted AS (SELECT * EXCLUDE (row_num), count(*) AS n FROM plain GROUP BY ALL),
most AS (SELECT * EXCLUDE (sheet, n), max(n) AS copies FROM counted GROUP BY ALL)
SELECT workbook, invoice, stock_code, description, quantity, invoice_ts, price, customer_id, country
FROM (SELECT *, unnest(range(copies)) AS copy FROM most)
