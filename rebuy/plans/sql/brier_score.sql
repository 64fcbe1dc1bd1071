-- Brier score per model.
SELECT model, avg((p - y) * (p - y)) AS brier FROM model_scores GROUP BY model
