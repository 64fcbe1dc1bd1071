-- First and last raw invoice time.
SELECT min(invoice_ts) AS date_min, max(invoice_ts) AS date_max FROM invoice_lines
