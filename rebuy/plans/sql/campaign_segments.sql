-- Campaign segment of each scored customer.
WITH edges AS (
  SELECT model, list_distinct(quantile_cont(p, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0])) AS e
  FROM model_scores GROUP BY model
),
deciles AS (
  SELECT s.model, s.customer_id, s.p, s.y,
         CAST(CASE WHEN len(e) > 1 THEN greatest(len(list_filter(e, lambda x: x < s.p)) - 1, 0) END AS INTEGER) AS decile
  FROM model_scores s JOIN edges USING (model)
),
segments AS (
  SELECT d.model, d.customer_id, d.p, d.y, d.decile, b.segment
  FROM deciles d LEFT JOIN campaign_bands b ON d.decile BETWEEN b.low_decile AND b.high_decile
)
SELECT model, customer_id, decile, segment FROM segments
