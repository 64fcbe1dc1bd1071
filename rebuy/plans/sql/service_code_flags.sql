-- Every raw line with is_service: upper-cased code listed or letters only; null code counts.
SELECT *, coalesce(upper(stock_code) IN ('POST', 'DOT', 'M', 'BANK CHARGES', 'AMAZONFEE', 'ADJUST', 'D', 'CRUK',
                                         'PADS', 'C2', 'B', 'S', 'TEST001', 'TEST002', 'GIFT', 'SAMPLES')
                   OR regexp_full_match(upper(stock_code), '[A-Z]+'), true) AS is_service
FROM invoice_lines
