-- Stepwise average precision per model.
WITH scored AS (SELECT * FROM model_scores),
steps AS (
  SELECT model, p, pos, neg,
         sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
         sum(pos) OVER (PARTITION BY model) AS n_pos, sum(neg) OVER (PARTITION BY model) AS n_neg,
         row_number() OVER w - 1 AS idx, count(*) OVER (PARTITION BY model) AS nsteps
  FROM (SELECT model, p, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg FROM scored GROUP BY model, p)
  WINDOW w AS (PARTITION BY model ORDER BY p DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
ap AS (SELECT model, CASE WHEN max(n_pos) > 0 THEN sum(pos / n_pos * tp / (tp + fp)) END AS ap FROM steps GROUP BY model)
SELECT model, ap FROM ap
