-- What cleaning keeps.
WITH {clean}
SELECT CAST((SELECT count(*) FROM invoice_lines) AS BIGINT) AS rows_raw,
       CAST((SELECT count(*) FROM valid) AS BIGINT) AS rows_valid,
       CAST(count(*) AS BIGINT) AS rows_clean,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers_clean,
       (SELECT cap FROM cap) AS revenue_cap,
       max(revenue) AS max_kept_revenue
FROM clean
