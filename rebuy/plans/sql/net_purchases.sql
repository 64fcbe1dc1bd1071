-- Every unit bought takes the place above those still held; a return empties the highest places.
WITH RECURSIVE valid AS (
  SELECT * FROM (
{valid_lines}
  )
),
moves AS (
  SELECT customer_id, upper(stock_code) AS product, price, invoice_ts, sum(bought)::BIGINT AS bought, sum(back)::BIGINT AS back
  FROM (SELECT customer_id, stock_code, price, invoice_ts, quantity AS bought, 0 AS back FROM valid
        UNION ALL
        SELECT customer_id, stock_code, price, invoice_ts, 0, -quantity FROM invoice_lines
        WHERE starts_with(invoice, 'C') AND quantity < 0 AND customer_id IS NOT NULL)
  GROUP BY ALL
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id, product, price ORDER BY invoice_ts) AS n FROM moves
),
-- The units held after each time, one step after the other.
piles AS (
  SELECT *, 0::BIGINT AS before, greatest(bought - back, 0) AS pile FROM numbered WHERE n = 1
  UNION ALL
  SELECT m.*, p.pile, greatest(p.pile + m.bought - m.back, 0)
  FROM piles p JOIN numbered m ON m.customer_id = p.customer_id AND m.product = p.product AND m.price = p.price AND m.n = p.n + 1
),
kept AS (
  SELECT p.customer_id, p.product, p.price, p.invoice_ts, p.bought, greatest(min(later.pile) - p.before, 0) AS kept
  FROM piles p JOIN piles later ON later.customer_id = p.customer_id AND later.product = p.product AND later.price = p.price
                               AND later.n >= p.n
  WHERE p.bought > 0 GROUP BY p.customer_id, p.product, p.price, p.invoice_ts, p.bought, p.before
)
SELECT customer_id, product, price, invoice_ts, bought AS units, bought - kept AS returned_units, kept * price AS net_revenue
FROM kept
