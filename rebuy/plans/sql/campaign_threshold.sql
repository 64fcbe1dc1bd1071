-- Profit of contacting every customer up to a score.
WITH {clean},
spent AS (
  SELECT customer_id, sum(revenue) AS value FROM clean
  WHERE invoice_ts >= TIMESTAMP '2010-12-11 00:00:00' AND invoice_ts < TIMESTAMP '2011-06-09 00:00:00'
  GROUP BY customer_id
),
steps AS (
  SELECT model, p, count(*) AS n, count(*) FILTER (y = 0) AS n_lost, coalesce(sum(value) FILTER (y = 0), 0) AS value
  FROM model_scores LEFT JOIN spent USING (customer_id) GROUP BY model, p
),
totals AS (
  SELECT model, p AS threshold, (sum(n) OVER up)::BIGINT AS contacted, (sum(n_lost) OVER up)::BIGINT AS lost,
         0.1::DOUBLE * sum(value) OVER up AS recovered, 10.0::DOUBLE * sum(n) OVER up AS cost
  FROM steps WINDOW up AS (PARTITION BY model ORDER BY p)
),
ranked AS (
  SELECT *, recovered - cost AS profit,
         row_number() OVER (PARTITION BY model ORDER BY recovered - cost DESC, threshold) AS place
  FROM totals
)
SELECT model, threshold, contacted, lost, recovered, cost, profit, place = 1 AND profit > 0 AS is_best FROM ranked
