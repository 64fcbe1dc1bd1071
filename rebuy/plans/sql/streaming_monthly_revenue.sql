-- Revenue (thousands), lines and distinct invoices per month over valid lines (no outlier cap).
WITH valid AS (
  SELECT invoice, invoice_ts, CAST(quantity AS DOUBLE) * price AS revenue
  FROM invoice_lines
  WHERE NOT coalesce(starts_with(invoice, 'C'), false)
    AND NOT coalesce(upper(stock_code) IN ('POST', 'DOT', 'M', 'BANK CHARGES', 'AMAZONFEE', 'ADJUST', 'D', 'CRUK',
                                           'PADS', 'C2', 'B', 'S', 'TEST001', 'TEST002', 'GIFT', 'SAMPLES')
                     OR regexp_full_match(upper(stock_code), '[A-Z]+'), true)
    AND quantity > 0 AND price > 0 AND NOT isnan(price) AND customer_id IS NOT NULL
)
SELECT last_day(CAST(invoice_ts AS DATE)) AS month_end, sum(revenue) / 1000.0 AS revenue_k,
       CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT invoice) AS BIGINT) AS invoices
FROM valid GROUP BY 1
