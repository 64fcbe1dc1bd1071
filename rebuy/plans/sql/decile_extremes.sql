-- Top and bottom decile rates and base rate per model.
WITH edges AS (
  SELECT model, list_distinct(quantile_cont(p, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0])) AS e
  FROM model_scores GROUP BY model
),
deciles AS (
  SELECT s.model, s.customer_id, s.p, s.y,
         CAST(CASE WHEN len(e) > 1 THEN greatest(len(list_filter(e, lambda x: x < s.p)) - 1, 0) END AS INTEGER) AS decile
  FROM model_scores s JOIN edges USING (model)
),
gains AS (
  SELECT model, decile, CAST(count(*) AS BIGINT) AS customers, 100.0 * avg(CAST(y AS DOUBLE)) AS repurchase_pct
  FROM deciles WHERE decile IS NOT NULL GROUP BY model, decile
),
ext AS (
  SELECT model, arg_max(repurchase_pct, decile) AS top_decile_pct,
         max(CASE WHEN decile = 0 THEN repurchase_pct END) AS bottom_decile_pct
  FROM gains GROUP BY model
),
base AS (SELECT model, 100.0 * avg(CAST(y AS DOUBLE)) AS base_pct FROM model_scores GROUP BY model)
SELECT base.model, ext.top_decile_pct, ext.bottom_decile_pct, base.base_pct FROM base LEFT JOIN ext USING (model)
