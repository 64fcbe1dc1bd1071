-- Gap mean, std and coefficient of variation per history customer.
WITH {clean},
hist AS (SELECT * FROM clean WHERE invoice_ts < TIMESTAMP '2011-06-09 00:00:00'),
times AS (SELECT DISTINCT customer_id, invoice_ts FROM hist),
gaps AS (
  SELECT customer_id, prev_ts, invoice_ts,
         CAST(floor((epoch_us(invoice_ts) - epoch_us(prev_ts)) / 86400000000.0) AS BIGINT) AS gap_days
  FROM (SELECT customer_id, invoice_ts, lag(invoice_ts) OVER (PARTITION BY customer_id ORDER BY invoice_ts) AS prev_ts FROM times)
  WHERE prev_ts IS NOT NULL
),
gstats AS (SELECT customer_id, avg(CAST(gap_days AS DOUBLE)) AS m, stddev_samp(CAST(gap_days AS DOUBLE)) AS s FROM gaps GROUP BY 1),
intervals AS (
  SELECT c.customer_id, coalesce(g.m, 999.0) AS ipi_mean, coalesce(g.s, 0.0) AS ipi_std,
         CASE WHEN g.m IS NULL OR g.m = 0 THEN 0.0 ELSE coalesce(g.s, 0.0) / g.m END AS ipi_cv
  FROM (SELECT DISTINCT customer_id FROM hist) c LEFT JOIN gstats g USING (customer_id)
)
SELECT * FROM intervals
