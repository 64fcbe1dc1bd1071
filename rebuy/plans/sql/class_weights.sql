-- Training weight per labelled customer: 1.220485824793041 for repurchasers, else 1.
SELECT customer_id, repurchase, CASE WHEN repurchase = 1 THEN 1.220485824793041 ELSE 1.0 END AS weight
FROM (
WITH {clean},
hist AS (SELECT * FROM clean WHERE invoice_ts < TIMESTAMP '2011-06-09 00:00:00'),
top AS (
  SELECT customer_id, country AS top_country FROM (
    SELECT customer_id, country, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, country) AS rn
    FROM (SELECT customer_id, country, count(*) AS n FROM hist GROUP BY customer_id, country))
  WHERE rn = 1
),
agg AS (
  SELECT customer_id,
         CAST(floor((epoch_us(TIMESTAMP '2011-06-09 00:00:00') - epoch_us(max(invoice_ts))) / 86400000000.0) AS BIGINT) AS recency,
         CAST(floor((epoch_us(TIMESTAMP '2011-06-09 00:00:00') - epoch_us(min(invoice_ts))) / 86400000000.0) AS BIGINT) AS tenure,
         CAST(count(DISTINCT invoice) AS BIGINT) AS frequency,
         CAST(count(*) AS BIGINT) AS n_lines,
         CAST(count(DISTINCT stock_code) AS BIGINT) AS n_products,
         sum(revenue) AS monetary,
         avg(revenue) AS avg_line,
         avg(CAST(quantity AS DOUBLE)) AS avg_qty,
         coalesce(stddev_samp(revenue), 0.0) AS std_revenue
  FROM hist GROUP BY customer_id
),
rfm AS (
  SELECT a.customer_id, t.top_country, a.recency, a.tenure, a.frequency, a.n_lines, a.n_products, a.monetary,
         a.monetary / a.frequency AS avg_ticket, a.avg_line, a.avg_qty, a.std_revenue,
         CAST(coalesce(t.top_country = 'United Kingdom', false) AS INTEGER) AS is_uk,
         a.frequency / (greatest(a.tenure, 1) / 30.0) AS buys_per_month
  FROM agg a JOIN top t USING (customer_id)
),
labels AS (
  SELECT customer_id,
         CAST(max(CASE WHEN invoice_ts >= TIMESTAMP '2011-06-09 00:00:00' AND invoice_ts <= TIMESTAMP '2011-12-06 00:00:00' THEN 1 ELSE 0 END) AS INTEGER) AS repurchase
  FROM clean GROUP BY customer_id
  HAVING min(invoice_ts) < TIMESTAMP '2011-06-09 00:00:00'
),
features12 AS (
  SELECT r.customer_id, recency, tenure, frequency, n_lines, n_products, monetary, avg_ticket, avg_line, avg_qty,
         std_revenue, is_uk, buys_per_month, l.repurchase
  FROM rfm r JOIN labels l USING (customer_id)
),
tp AS (
  SELECT customer_id, CAST(d AS INTEGER) AS day_of_week_mode FROM (
    SELECT customer_id, d, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, d) rn
    FROM (SELECT customer_id, isodow(invoice_ts) - 1 AS d, count(*) n FROM hist GROUP BY ALL)) WHERE rn = 1),
hp AS (
  SELECT customer_id, CAST(h AS INTEGER) AS hour_mode FROM (
    SELECT customer_id, h, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, h) rn
    FROM (SELECT customer_id, hour(invoice_ts) AS h, count(*) n FROM hist GROUP BY ALL)) WHERE rn = 1),
wk AS (SELECT customer_id, avg(CASE WHEN isodow(invoice_ts) >= 6 THEN 1.0 ELSE 0.0 END) AS weekend_ratio FROM hist GROUP BY 1),
times AS (SELECT DISTINCT customer_id, invoice_ts FROM hist),
gaps AS (
  SELECT customer_id, CAST(floor((epoch_us(invoice_ts) - epoch_us(prev_ts)) / 86400000000.0) AS BIGINT) AS gap_days
  FROM (SELECT customer_id, invoice_ts, lag(invoice_ts) OVER (PARTITION BY customer_id ORDER BY invoice_ts) AS prev_ts FROM times)
  WHERE prev_ts IS NOT NULL
),
gstats AS (SELECT customer_id, avg(CAST(gap_days AS DOUBLE)) AS m, stddev_samp(CAST(gap_days AS DOUBLE)) AS s FROM gaps GROUP BY 1),
bounds AS (SELECT customer_id, min(invoice_ts) AS first_ts, max(invoice_ts) AS last_ts, count(*) AS n FROM hist GROUP BY 1),
halves AS (
  SELECT h.customer_id, h.invoice_ts, h.revenue, b.first_ts, b.last_ts,
         CASE WHEN epoch_us(h.invoice_ts) - epoch_us(b.first_ts) <= epoch_us(b.last_ts) - epoch_us(h.invoice_ts)
              THEN 'early' ELSE 'late' END AS half
  FROM hist h JOIN bounds b USING (customer_id)
),
trend AS (
  SELECT customer_id,
         CASE WHEN max(b.n) <= 1 OR sum(revenue) <= 0 THEN 0.0
              ELSE (sum(CASE WHEN half = 'late' THEN revenue ELSE 0 END) - sum(CASE WHEN half = 'early' THEN revenue ELSE 0 END))
                   / (sum(CASE WHEN half = 'late' THEN revenue ELSE 0 END) + sum(CASE WHEN half = 'early' THEN revenue ELSE 0 END)) END AS revenue_trend
  FROM halves JOIN bounds b USING (customer_id) GROUP BY customer_id
),
recent AS (
  SELECT customer_id,
         CAST(count(DISTINCT CASE WHEN invoice_ts >= TIMESTAMP '2011-05-10 00:00:00' THEN invoice END) AS BIGINT) AS freq_last30d,
         CAST(count(DISTINCT CASE WHEN invoice_ts >= TIMESTAMP '2011-04-10 00:00:00' THEN invoice END) AS BIGINT) AS freq_last60d,
         CAST(count(DISTINCT CASE WHEN invoice_ts >= TIMESTAMP '2011-03-11 00:00:00' THEN invoice END) AS BIGINT) AS freq_last90d
  FROM hist GROUP BY customer_id
),
countries AS (SELECT customer_id, CAST(count(DISTINCT country) AS BIGINT) AS n_countries FROM hist GROUP BY 1),
derived AS (
  SELECT customer_id,
         n_products / greatest(frequency, 1) AS product_diversity,
         monetary / greatest(n_products, 1) AS revenue_per_product,
         CAST(recency * frequency AS BIGINT) AS recency_x_freq,
         monetary / greatest(tenure, 1) AS monetary_per_tenure,
         n_countries,
         ln(1 + monetary) AS log_monetary, ln(1 + std_revenue) AS log_std_revenue, ln(1 + avg_ticket) AS log_avg_ticket
  FROM rfm JOIN countries USING (customer_id)
)
SELECT f.customer_id, f.recency, f.tenure, f.frequency, f.n_lines, f.n_products, f.monetary, f.avg_ticket, f.avg_line,
       f.avg_qty, f.std_revenue, f.is_uk, f.buys_per_month, tp.day_of_week_mode, hp.hour_mode, wk.weekend_ratio,
       coalesce(g.m, 999.0) AS ipi_mean, coalesce(g.s, 0.0) AS ipi_std,
       CASE WHEN g.m IS NULL OR g.m = 0 THEN 0.0 ELSE coalesce(g.s, 0.0) / g.m END AS ipi_cv,
       t.revenue_trend, r.freq_last30d, r.freq_last60d, r.freq_last90d, d.product_diversity, d.revenue_per_product,
       d.recency_x_freq, d.monetary_per_tenure, d.n_countries, d.log_monetary, d.log_std_revenue, d.log_avg_ticket,
       f.repurchase
FROM features12 f JOIN tp USING (customer_id) JOIN hp USING (customer_id) JOIN wk USING (customer_id)
LEFT JOIN gstats g USING (customer_id) JOIN trend t USING (customer_id) JOIN recent r USING (customer_id)
JOIN derived d USING (customer_id)

) AS features30
