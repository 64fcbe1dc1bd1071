-- Distinct invoices in the last 30, 60 and 90 days before the cutoff.
WITH {clean},
hist AS (SELECT * FROM clean WHERE invoice_ts < TIMESTAMP '2011-06-09 00:00:00'),
recent AS (
  SELECT customer_id,
         CAST(count(DISTINCT CASE WHEN invoice_ts >= TIMESTAMP '2011-05-10 00:00:00' THEN invoice END) AS BIGINT) AS freq_last30d,
         CAST(count(DISTINCT CASE WHEN invoice_ts >= TIMESTAMP '2011-04-10 00:00:00' THEN invoice END) AS BIGINT) AS freq_last60d,
         CAST(count(DISTINCT CASE WHEN invoice_ts >= TIMESTAMP '2011-03-11 00:00:00' THEN invoice END) AS BIGINT) AS freq_last90d
  FROM hist GROUP BY customer_id
)
SELECT * FROM recent
