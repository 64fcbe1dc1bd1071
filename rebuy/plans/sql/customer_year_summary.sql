-- Spend, invoices and mean ticket per customer and year.
WITH {clean}
SELECT customer_id, CAST(year(invoice_ts) AS INTEGER) AS year, sum(revenue) AS spend,
       CAST(count(DISTINCT invoice) AS BIGINT) AS invoices, sum(revenue) / count(DISTINCT invoice) AS mean_ticket
FROM clean GROUP BY customer_id, year(invoice_ts)
