-- Retention and revenue of monthly cohorts, months without buyers included.
WITH {clean},
months AS (
  SELECT customer_id, CAST(date_trunc('month', invoice_ts) AS DATE) AS month, sum(revenue) AS revenue
  FROM clean GROUP BY ALL
),
cohorts AS (SELECT customer_id, min(month) AS cohort FROM months GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS cohort_customers FROM cohorts GROUP BY cohort),
calendar AS (
  SELECT cohort, cohort_customers, CAST(unnest(generate_series(
           CAST(cohort AS TIMESTAMP), (SELECT CAST(max(month) AS TIMESTAMP) FROM months), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM sizes
),
active AS (
  SELECT cohort, month, count(*) AS n, sum(revenue) AS revenue FROM months JOIN cohorts USING (customer_id) GROUP BY ALL
)
SELECT last_day(cohort) AS cohort_month, CAST(datediff('month', cohort, month) AS INTEGER) AS months_since,
       cohort_customers, coalesce(n, 0) AS active_customers, coalesce(n, 0) / cohort_customers AS retention,
       coalesce(revenue, 0.0) AS revenue
FROM calendar LEFT JOIN active USING (cohort, month)
