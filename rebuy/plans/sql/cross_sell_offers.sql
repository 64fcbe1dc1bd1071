-- Ten products per cross-sell customer that go with what they bought.
WITH {clean},
target AS (
  SELECT DISTINCT customer_id FROM ({campaign_segments}) WHERE model = 'tuned_boosted' AND segment = 'cross_sell'
),
hist AS (
  SELECT DISTINCT customer_id, invoice, upper(stock_code) AS product
  FROM clean WHERE invoice_ts < TIMESTAMP '2011-06-09 00:00:00'
),
baskets AS (SELECT DISTINCT invoice, product FROM hist WHERE invoice IS NOT NULL),
bought AS (SELECT DISTINCT customer_id, product FROM hist JOIN target USING (customer_id)),
held AS (
  SELECT b.customer_id, o.invoice, count(*) AS n
  FROM bought b JOIN baskets o USING (product) GROUP BY b.customer_id, o.invoice
),
sums AS (
  SELECT customer_id, product, CAST(sum(n) AS BIGINT) AS together
  FROM held JOIN baskets USING (invoice) GROUP BY customer_id, product
),
support AS (SELECT product, count(*) AS n FROM baskets GROUP BY product),
offers AS (
  SELECT customer_id, product, together, CAST(together AS DOUBLE) * together / n AS affinity
  FROM sums ANTI JOIN bought USING (customer_id, product) JOIN support USING (product)
)
SELECT customer_id, CAST(rank AS INTEGER) AS rank, product, together, affinity
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY affinity DESC, product) AS rank FROM offers)
WHERE rank <= 10
