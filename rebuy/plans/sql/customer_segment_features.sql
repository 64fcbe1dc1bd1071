-- Mean of each of the thirty features per campaign segment of the tuned model.
WITH segments AS (
  SELECT customer_id, segment FROM ({campaign_segments}) WHERE model = 'tuned_boosted' AND segment IS NOT NULL
),
features AS (SELECT * FROM ({customer_features_30})),
described AS (SELECT segment, features.* FROM segments JOIN features USING (customer_id)),
means AS (
  SELECT segment, count(*) AS described, avg(COLUMNS(* EXCLUDE (segment, customer_id, repurchase)))
  FROM described GROUP BY segment
)
SELECT s.segment, s.customers, coalesce(m.described, 0) AS described, m.* EXCLUDE (segment, described)
FROM (SELECT segment, count(*) AS customers FROM segments GROUP BY segment) s LEFT JOIN means m USING (segment)
