-- Modal weekday and hour, weekend share.
WITH {clean},
hist AS (SELECT * FROM clean WHERE invoice_ts < TIMESTAMP '2011-06-09 00:00:00'),
dow AS (SELECT customer_id, d FROM (
  SELECT customer_id, d, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, d) rn
  FROM (SELECT customer_id, isodow(invoice_ts) - 1 AS d, count(*) n FROM hist GROUP BY ALL)) WHERE rn = 1),
hr AS (SELECT customer_id, h FROM (
  SELECT customer_id, h, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, h) rn
  FROM (SELECT customer_id, hour(invoice_ts) AS h, count(*) n FROM hist GROUP BY ALL)) WHERE rn = 1),
wk AS (SELECT customer_id, avg(CASE WHEN isodow(invoice_ts) >= 6 THEN 1.0 ELSE 0.0 END) AS weekend_ratio FROM hist GROUP BY 1)
SELECT customer_id, CAST(d AS INTEGER) AS day_of_week_mode, CAST(h AS INTEGER) AS hour_mode, weekend_ratio
FROM wk JOIN dow USING (customer_id) JOIN hr USING (customer_id)
