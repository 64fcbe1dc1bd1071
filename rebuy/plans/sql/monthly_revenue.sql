-- Clean revenue in thousands per month, empty months as zero.
WITH {clean},
sums AS (SELECT last_day(CAST(invoice_ts AS DATE)) AS month_end, sum(revenue) AS rev FROM clean GROUP BY 1),
cal AS (
  SELECT last_day(CAST(m AS DATE)) AS month_end
  FROM (SELECT unnest(generate_series(date_trunc('month', min(month_end)), date_trunc('month', max(month_end)), INTERVAL 1 MONTH)) AS m FROM sums)
)
SELECT cal.month_end, coalesce(sums.rev, 0.0) / 1000.0 AS revenue_k FROM cal LEFT JOIN sums USING (month_end)
