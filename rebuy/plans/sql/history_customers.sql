-- Customers with a clean line before the cutoff.
WITH {clean},
hist AS (SELECT * FROM clean WHERE invoice_ts < TIMESTAMP '2011-06-09 00:00:00')
SELECT DISTINCT customer_id FROM hist
