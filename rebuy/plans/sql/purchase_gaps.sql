-- Whole-day gaps between consecutive distinct history times.
WITH {clean},
hist AS (SELECT * FROM clean WHERE invoice_ts < TIMESTAMP '2011-06-09 00:00:00'),
times AS (SELECT DISTINCT customer_id, invoice_ts FROM hist),
gaps AS (
  SELECT customer_id, prev_ts, invoice_ts,
         CAST(floor((epoch_us(invoice_ts) - epoch_us(prev_ts)) / 86400000000.0) AS BIGINT) AS gap_days
  FROM (SELECT customer_id, invoice_ts, lag(invoice_ts) OVER (PARTITION BY customer_id ORDER BY invoice_ts) AS prev_ts FROM times)
  WHERE prev_ts IS NOT NULL
)
SELECT * FROM gaps
