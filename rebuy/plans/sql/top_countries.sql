-- Ten countries with the most clean revenue.
WITH {clean}
SELECT CAST(row_number() OVER (ORDER BY revenue_k DESC, country) AS INTEGER) AS rank, country, revenue_k
FROM (SELECT country, sum(revenue) / 1000.0 AS revenue_k FROM clean GROUP BY country)
ORDER BY revenue_k DESC, country LIMIT 10
