-- Repurchase label per history customer.
WITH {clean},
labels AS (
  SELECT customer_id,
         CAST(max(CASE WHEN invoice_ts >= TIMESTAMP '2011-06-09 00:00:00' AND invoice_ts <= TIMESTAMP '2011-12-06 00:00:00' THEN 1 ELSE 0 END) AS INTEGER) AS repurchase
  FROM clean GROUP BY customer_id
  HAVING min(invoice_ts) < TIMESTAMP '2011-06-09 00:00:00'
)
SELECT * FROM labels
