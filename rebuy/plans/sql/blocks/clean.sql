-- Common table expressions: valid lines, the revenue cap, and the clean lines below it.
valid AS (
  SELECT invoice, stock_code, description, quantity, invoice_ts, price, customer_id, country,
         CAST(quantity AS DOUBLE) * price AS revenue
  FROM invoice_lines
  WHERE NOT coalesce(starts_with(invoice, 'C'), false)
    AND NOT coalesce(upper(stock_code) IN ('POST', 'DOT', 'M', 'BANK CHARGES', 'AMAZONFEE', 'ADJUST', 'D', 'CRUK',
                                           'PADS', 'C2', 'B', 'S', 'TEST001', 'TEST002', 'GIFT', 'SAMPLES')
                     OR regexp_full_match(upper(stock_code), '[A-Z]+'), true)
    AND quantity > 0 AND price > 0 AND NOT isnan(price) AND customer_id IS NOT NULL
),
cap AS (SELECT quantile_cont(revenue, 0.995) AS cap FROM valid),
clean AS (SELECT valid.* FROM valid, cap WHERE valid.revenue <= cap.cap)
