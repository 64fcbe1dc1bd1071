-- Exact AUC per model by counting positive-negative pairs (ties one half).
WITH scored AS (SELECT * FROM model_scores),
pairs AS (
  SELECT a.model,
         sum(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0.0 END) AS wins, count(*) AS n
  FROM scored a JOIN scored b ON a.model = b.model AND a.y = 1 AND b.y = 0
  GROUP BY a.model
),
auc AS (SELECT m.model, pairs.wins / pairs.n AS auc FROM (SELECT DISTINCT model FROM scored) m LEFT JOIN pairs USING (model))
SELECT model, auc FROM auc
