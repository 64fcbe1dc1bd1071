-- Rows, positives, AUC, AP and Brier per model.
WITH scored AS (SELECT * FROM model_scores),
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
SELECT s.model, CAST(count(*) AS BIGINT) AS customers, CAST(count(*) FILTER (WHERE y = 1) AS BIGINT) AS positives,
       any_value(auc.auc) AS auc, any_value(ap.ap) AS ap, avg((p - y) * (p - y)) AS brier
FROM scored s JOIN auc USING (model) JOIN ap USING (model) GROUP BY s.model
