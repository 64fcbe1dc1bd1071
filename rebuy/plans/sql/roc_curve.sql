-- ROC points per model from the origin, collinear inner points dropped.
WITH scored AS (SELECT * FROM model_scores),
steps AS (
  SELECT model, p, pos, neg,
         sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
         sum(pos) OVER (PARTITION BY model) AS n_pos, sum(neg) OVER (PARTITION BY model) AS n_neg,
         row_number() OVER w - 1 AS idx, count(*) OVER (PARTITION BY model) AS nsteps
  FROM (SELECT model, p, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg FROM scored GROUP BY model, p)
  WINDOW w AS (PARTITION BY model ORDER BY p DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
ap AS (SELECT model, CASE WHEN max(n_pos) > 0 THEN sum(pos / n_pos * tp / (tp + fp)) END AS ap FROM steps GROUP BY model),
nb AS (
  SELECT *, lag(tp) OVER w2 AS ptp, lead(tp) OVER w2 AS ntp, lag(fp) OVER w2 AS pfp, lead(fp) OVER w2 AS nfp
  FROM steps WHERE n_pos > 0 AND n_neg > 0
  WINDOW w2 AS (PARTITION BY model ORDER BY p DESC)
),
kept AS (SELECT * FROM nb WHERE idx = 0 OR idx = nsteps - 1 OR ptp - 2 * tp + ntp <> 0 OR pfp - 2 * fp + nfp <> 0)
SELECT model, CAST(row_number() OVER (PARTITION BY model ORDER BY p DESC) AS INTEGER) AS point,
       fp / n_neg AS fpr, tp / n_pos AS tpr, p AS threshold
FROM kept
UNION ALL
SELECT DISTINCT model, 0, 0.0, 0.0, CAST('inf' AS DOUBLE) FROM steps WHERE n_pos > 0 AND n_neg > 0
