-- History lines tagged early or late.
WITH {clean},
hist AS (SELECT * FROM clean WHERE invoice_ts < TIMESTAMP '2011-06-09 00:00:00'),
bounds AS (SELECT customer_id, min(invoice_ts) AS first_ts, max(invoice_ts) AS last_ts, count(*) AS n FROM hist GROUP BY 1),
halves AS (
  SELECT h.customer_id, h.invoice_ts, h.revenue, b.first_ts, b.last_ts,
         CASE WHEN epoch_us(h.invoice_ts) - epoch_us(b.first_ts) <= epoch_us(b.last_ts) - epoch_us(h.invoice_ts)
              THEN 'early' ELSE 'late' END AS half
  FROM hist h JOIN bounds b USING (customer_id)
)
SELECT * FROM halves
