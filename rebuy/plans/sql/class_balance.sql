-- Labelled customers per class.
WITH {clean},
labels AS (
  SELECT customer_id,
         max(CASE WHEN invoice_ts >= TIMESTAMP '2011-06-09 00:00:00' AND invoice_ts <= TIMESTAMP '2011-12-06 00:00:00' THEN 1 ELSE 0 END) AS repurchase
  FROM clean GROUP BY customer_id HAVING min(invoice_ts) < TIMESTAMP '2011-06-09 00:00:00'
)
SELECT CAST(repurchase AS INTEGER) AS repurchase, CAST(count(*) AS BIGINT) AS customers,
       CAST((SELECT count(*) FROM labels) AS BIGINT) AS total,
       100.0 * count(*) / (SELECT count(*) FROM labels) AS pct
FROM labels GROUP BY repurchase
