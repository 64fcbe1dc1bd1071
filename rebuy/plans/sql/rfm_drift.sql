-- Distance between the distributions of a feature at neighbouring cutoffs.
WITH {clean},
cutoffs AS (
  SELECT n, TIMESTAMP '2010-06-09 00:00:00' + to_months(CAST(3 * n AS INTEGER)) AS cutoff FROM range(7) t(n)
),
rfm AS (
  SELECT n, customer_id,
         floor((epoch_us(any_value(cutoff)) - epoch_us(max(invoice_ts))) / 86400000000.0) AS recency,
         CAST(count(DISTINCT invoice) AS DOUBLE) AS frequency, round(sum(revenue), 2) AS monetary
  FROM clean JOIN cutoffs ON invoice_ts < cutoff GROUP BY n, customer_id
),
long AS (
  SELECT n, 'recency' AS feature, recency AS value FROM rfm UNION ALL
  SELECT n, 'frequency', frequency FROM rfm UNION ALL
  SELECT n, 'monetary', monetary FROM rfm
),
pairs AS (
  SELECT n, feature, value, 1 AS cur, 0 AS prev FROM long UNION ALL
  SELECT n + 1, feature, value, 0, 1 FROM long
),
steps AS (
  SELECT n, feature, sum(cur) OVER w AS cur, sum(prev) OVER w AS prev,
         sum(cur) OVER all_rows AS n_cur, sum(prev) OVER all_rows AS n_prev
  FROM pairs WINDOW w AS (PARTITION BY n, feature ORDER BY value RANGE UNBOUNDED PRECEDING),
                    all_rows AS (PARTITION BY n, feature)
),
ks AS (
  SELECT n, feature, CASE WHEN min(n_cur) > 0 AND min(n_prev) > 0
                          THEN max(abs(cur / nullif(n_cur, 0) - prev / nullif(n_prev, 0))) END AS ks_distance
  FROM steps GROUP BY n, feature
),
means AS (
  SELECT n, feature, CAST(sum(cur) AS BIGINT) AS customers, CAST(sum(prev) AS BIGINT) AS previous_customers,
         avg(value) FILTER (cur = 1) AS mean_value, avg(value) FILTER (prev = 1) AS previous_mean
  FROM pairs GROUP BY n, feature
)
SELECT cutoff, feature, coalesce(customers, 0) AS customers, coalesce(previous_customers, 0) AS previous_customers,
       mean_value, previous_mean, ks_distance
FROM (SELECT * FROM cutoffs, (VALUES ('recency'), ('frequency'), ('monetary')) f(feature) WHERE n > 0)
LEFT JOIN means USING (n, feature) LEFT JOIN ks USING (n, feature)
