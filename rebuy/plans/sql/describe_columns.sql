-- Summary statistics of the numeric raw columns.
WITH long AS (
  SELECT 'quantity' AS column_name, 1 AS ord, CAST(quantity AS DOUBLE) AS v FROM invoice_lines
  UNION ALL SELECT 'price', 2, CASE WHEN isnan(price) THEN NULL ELSE price END FROM invoice_lines
  UNION ALL SELECT 'customer_id', 3, CAST(customer_id AS DOUBLE) FROM invoice_lines
)
SELECT column_name, CAST(count(v) AS BIGINT) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM long GROUP BY column_name, ord ORDER BY ord
