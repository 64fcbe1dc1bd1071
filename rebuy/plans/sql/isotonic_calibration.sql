-- Isotonic fit as the greatest, over starts at or below a score, of the least mean outcome
-- over ends at or above it.
WITH scores AS (
  SELECT model, p, count(*) AS customers, sum(y) AS positives,
         row_number() OVER (PARTITION BY model ORDER BY p) AS i
  FROM model_scores GROUP BY model, p
),
sums AS (
  SELECT *, sum(customers) OVER w AS n, sum(positives) OVER w AS pos
  FROM scores WINDOW w AS (PARTITION BY model ORDER BY i)
),
means AS (
  SELECT a.model, a.i AS a, b.i AS b, (b.pos - a.pos + a.positives) / (b.n - a.n + a.customers) AS mean
  FROM sums a JOIN sums b ON a.model = b.model AND a.i <= b.i
),
least_means AS (
  SELECT model, a, b, min(mean) OVER (PARTITION BY model, a ORDER BY b DESC) AS mean FROM means
),
fit AS (SELECT model, b AS i, max(mean) AS calibrated_p FROM least_means GROUP BY model, b)
SELECT model, p, customers, calibrated_p FROM scores JOIN fit USING (model, i)
