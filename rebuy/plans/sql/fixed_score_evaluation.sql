-- AUC, AP and Brier of two fixed scores over all labelled customers.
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
scored AS (
  SELECT 'recency_score' AS model, customer_id, 1.0 / (1.0 + recency / 180.0) AS p, repurchase AS y FROM features12
  UNION ALL
  SELECT 'frequency_score', customer_id, frequency / (frequency + 10.0), repurchase FROM features12
),
pairs AS (
  SELECT a.model,
         sum(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0.0 END) AS wins, count(*) AS n
  FROM scored a JOIN scored b ON a.model = b.model AND a.y = 1 AND b.y = 0
  GROUP BY a.model
),
auc AS (SELECT m.model, pairs.wins / pairs.n AS auc FROM (SELECT DISTINCT model FROM scored) m LEFT JOIN pairs USING (model)),
steps AS (
  SELECT model, p, pos, neg,
         sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
         sum(pos) OVER (PARTITION BY model) AS n_pos, sum(neg) OVER (PARTITION BY model) AS n_neg,
         row_number() OVER w - 1 AS idx, count(*) OVER (PARTITION BY model) AS nsteps
  FROM (SELECT model, p, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg FROM scored GROUP BY model, p)
  WINDOW w AS (PARTITION BY model ORDER BY p DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
ap AS (SELECT model, CASE WHEN max(n_pos) > 0 THEN sum(pos / n_pos * tp / (tp + fp)) END AS ap FROM steps GROUP BY model)
SELECT s.model, CAST(count(*) AS BIGINT) AS customers, any_value(auc.auc) AS auc, any_value(ap.ap) AS ap,
       avg((p - y) * (p - y)) AS brier
FROM scored s JOIN auc USING (model) JOIN ap USING (model) GROUP BY s.model
