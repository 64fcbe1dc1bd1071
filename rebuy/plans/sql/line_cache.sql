-- Invoice lines of every parseable workbook row.
WITH hdr AS (
  SELECT workbook, sheet,
    CASE WHEN regexp_replace(col_a, '^\s+|\s+$', '', 'g') = 'Invoice' THEN 'a' WHEN regexp_replace(col_b, '^\s+|\s+$', '', 'g') = 'Invoice' THEN 'b' WHEN regexp_replace(col_c, '^\s+|\s+$', '', 'g') = 'Invoice' THEN 'c' WHEN regexp_replace(col_d, '^\s+|\s+$', '', 'g') = 'Invoice' THEN 'd' WHEN regexp_replace(col_e, '^\s+|\s+$', '', 'g') = 'Invoice' THEN 'e' WHEN regexp_replace(col_f, '^\s+|\s+$', '', 'g') = 'Invoice' THEN 'f' WHEN regexp_replace(col_g, '^\s+|\s+$', '', 'g') = 'Invoice' THEN 'g' WHEN regexp_replace(col_h, '^\s+|\s+$', '', 'g') = 'Invoice' THEN 'h' WHEN regexp_replace(col_i, '^\s+|\s+$', '', 'g') = 'Invoice' THEN 'i' END AS at_invoice,
    CASE WHEN regexp_replace(col_a, '^\s+|\s+$', '', 'g') = 'StockCode' THEN 'a' WHEN regexp_replace(col_b, '^\s+|\s+$', '', 'g') = 'StockCode' THEN 'b' WHEN regexp_replace(col_c, '^\s+|\s+$', '', 'g') = 'StockCode' THEN 'c' WHEN regexp_replace(col_d, '^\s+|\s+$', '', 'g') = 'StockCode' THEN 'd' WHEN regexp_replace(col_e, '^\s+|\s+$', '', 'g') = 'StockCode' THEN 'e' WHEN regexp_replace(col_f, '^\s+|\s+$', '', 'g') = 'StockCode' THEN 'f' WHEN regexp_replace(col_g, '^\s+|\s+$', '', 'g') = 'StockCode' THEN 'g' WHEN regexp_replace(col_h, '^\s+|\s+$', '', 'g') = 'StockCode' THEN 'h' WHEN regexp_replace(col_i, '^\s+|\s+$', '', 'g') = 'StockCode' THEN 'i' END AS at_stock_code,
    CASE WHEN regexp_replace(col_a, '^\s+|\s+$', '', 'g') = 'Description' THEN 'a' WHEN regexp_replace(col_b, '^\s+|\s+$', '', 'g') = 'Description' THEN 'b' WHEN regexp_replace(col_c, '^\s+|\s+$', '', 'g') = 'Description' THEN 'c' WHEN regexp_replace(col_d, '^\s+|\s+$', '', 'g') = 'Description' THEN 'd' WHEN regexp_replace(col_e, '^\s+|\s+$', '', 'g') = 'Description' THEN 'e' WHEN regexp_replace(col_f, '^\s+|\s+$', '', 'g') = 'Description' THEN 'f' WHEN regexp_replace(col_g, '^\s+|\s+$', '', 'g') = 'Description' THEN 'g' WHEN regexp_replace(col_h, '^\s+|\s+$', '', 'g') = 'Description' THEN 'h' WHEN regexp_replace(col_i, '^\s+|\s+$', '', 'g') = 'Description' THEN 'i' END AS at_description,
    CASE WHEN regexp_replace(col_a, '^\s+|\s+$', '', 'g') = 'Quantity' THEN 'a' WHEN regexp_replace(col_b, '^\s+|\s+$', '', 'g') = 'Quantity' THEN 'b' WHEN regexp_replace(col_c, '^\s+|\s+$', '', 'g') = 'Quantity' THEN 'c' WHEN regexp_replace(col_d, '^\s+|\s+$', '', 'g') = 'Quantity' THEN 'd' WHEN regexp_replace(col_e, '^\s+|\s+$', '', 'g') = 'Quantity' THEN 'e' WHEN regexp_replace(col_f, '^\s+|\s+$', '', 'g') = 'Quantity' THEN 'f' WHEN regexp_replace(col_g, '^\s+|\s+$', '', 'g') = 'Quantity' THEN 'g' WHEN regexp_replace(col_h, '^\s+|\s+$', '', 'g') = 'Quantity' THEN 'h' WHEN regexp_replace(col_i, '^\s+|\s+$', '', 'g') = 'Quantity' THEN 'i' END AS at_quantity,
    CASE WHEN regexp_replace(col_a, '^\s+|\s+$', '', 'g') = 'InvoiceDate' THEN 'a' WHEN regexp_replace(col_b, '^\s+|\s+$', '', 'g') = 'InvoiceDate' THEN 'b' WHEN regexp_replace(col_c, '^\s+|\s+$', '', 'g') = 'InvoiceDate' THEN 'c' WHEN regexp_replace(col_d, '^\s+|\s+$', '', 'g') = 'InvoiceDate' THEN 'd' WHEN regexp_replace(col_e, '^\s+|\s+$', '', 'g') = 'InvoiceDate' THEN 'e' WHEN regexp_replace(col_f, '^\s+|\s+$', '', 'g') = 'InvoiceDate' THEN 'f' WHEN regexp_replace(col_g, '^\s+|\s+$', '', 'g') = 'InvoiceDate' THEN 'g' WHEN regexp_replace(col_h, '^\s+|\s+$', '', 'g') = 'InvoiceDate' THEN 'h' WHEN regexp_replace(col_i, '^\s+|\s+$', '', 'g') = 'InvoiceDate' THEN 'i' END AS at_invoice_ts,
    CASE WHEN regexp_replace(col_a, '^\s+|\s+$', '', 'g') = 'Price' THEN 'a' WHEN regexp_replace(col_b, '^\s+|\s+$', '', 'g') = 'Price' THEN 'b' WHEN regexp_replace(col_c, '^\s+|\s+$', '', 'g') = 'Price' THEN 'c' WHEN regexp_replace(col_d, '^\s+|\s+$', '', 'g') = 'Price' THEN 'd' WHEN regexp_replace(col_e, '^\s+|\s+$', '', 'g') = 'Price' THEN 'e' WHEN regexp_replace(col_f, '^\s+|\s+$', '', 'g') = 'Price' THEN 'f' WHEN regexp_replace(col_g, '^\s+|\s+$', '', 'g') = 'Price' THEN 'g' WHEN regexp_replace(col_h, '^\s+|\s+$', '', 'g') = 'Price' THEN 'h' WHEN regexp_replace(col_i, '^\s+|\s+$', '', 'g') = 'Price' THEN 'i' END AS at_price,
    CASE WHEN regexp_replace(col_a, '^\s+|\s+$', '', 'g') = 'Customer ID' THEN 'a' WHEN regexp_replace(col_b, '^\s+|\s+$', '', 'g') = 'Customer ID' THEN 'b' WHEN regexp_replace(col_c, '^\s+|\s+$', '', 'g') = 'Customer ID' THEN 'c' WHEN regexp_replace(col_d, '^\s+|\s+$', '', 'g') = 'Customer ID' THEN 'd' WHEN regexp_replace(col_e, '^\s+|\s+$', '', 'g') = 'Customer ID' THEN 'e' WHEN regexp_replace(col_f, '^\s+|\s+$', '', 'g') = 'Customer ID' THEN 'f' WHEN regexp_replace(col_g, '^\s+|\s+$', '', 'g') = 'Customer ID' THEN 'g' WHEN regexp_replace(col_h, '^\s+|\s+$', '', 'g') = 'Customer ID' THEN 'h' WHEN regexp_replace(col_i, '^\s+|\s+$', '', 'g') = 'Customer ID' THEN 'i' END AS at_customer_id,
    CASE WHEN regexp_replace(col_a, '^\s+|\s+$', '', 'g') = 'Country' THEN 'a' WHEN regexp_replace(col_b, '^\s+|\s+$', '', 'g') = 'Country' THEN 'b' WHEN regexp_replace(col_c, '^\s+|\s+$', '', 'g') = 'Country' THEN 'c' WHEN regexp_replace(col_d, '^\s+|\s+$', '', 'g') = 'Country' THEN 'd' WHEN regexp_replace(col_e, '^\s+|\s+$', '', 'g') = 'Country' THEN 'e' WHEN regexp_replace(col_f, '^\s+|\s+$', '', 'g') = 'Country' THEN 'f' WHEN regexp_replace(col_g, '^\s+|\s+$', '', 'g') = 'Country' THEN 'g' WHEN regexp_replace(col_h, '^\s+|\s+$', '', 'g') = 'Country' THEN 'h' WHEN regexp_replace(col_i, '^\s+|\s+$', '', 'g') = 'Country' THEN 'i' END AS at_country
  FROM sheet_rows WHERE row_num = 1
),
cells AS (
  SELECT r.workbook, r.sheet, r.row_num, coalesce(at_invoice IS NOT NULL AND at_stock_code IS NOT NULL AND at_description IS NOT NULL AND at_quantity IS NOT NULL AND at_invoice_ts IS NOT NULL AND at_price IS NOT NULL AND at_customer_id IS NOT NULL AND at_country IS NOT NULL, false) AS header_ok,
    CASE WHEN at_invoice = 'a' THEN col_a WHEN at_invoice = 'b' THEN col_b WHEN at_invoice = 'c' THEN col_c WHEN at_invoice = 'd' THEN col_d WHEN at_invoice = 'e' THEN col_e WHEN at_invoice = 'f' THEN col_f WHEN at_invoice = 'g' THEN col_g WHEN at_invoice = 'h' THEN col_h WHEN at_invoice = 'i' THEN col_i END AS invoice_text,
    CASE WHEN at_stock_code = 'a' THEN col_a WHEN at_stock_code = 'b' THEN col_b WHEN at_stock_code = 'c' THEN col_c WHEN at_stock_code = 'd' THEN col_d WHEN at_stock_code = 'e' THEN col_e WHEN at_stock_code = 'f' THEN col_f WHEN at_stock_code = 'g' THEN col_g WHEN at_stock_code = 'h' THEN col_h WHEN at_stock_code = 'i' THEN col_i END AS stock_code_text,
    CASE WHEN at_description = 'a' THEN col_a WHEN at_description = 'b' THEN col_b WHEN at_description = 'c' THEN col_c WHEN at_description = 'd' THEN col_d WHEN at_description = 'e' THEN col_e WHEN at_description = 'f' THEN col_f WHEN at_description = 'g' THEN col_g WHEN at_description = 'h' THEN col_h WHEN at_description = 'i' THEN col_i END AS description_text,
    CASE WHEN at_quantity = 'a' THEN col_a WHEN at_quantity = 'b' THEN col_b WHEN at_quantity = 'c' THEN col_c WHEN at_quantity = 'd' THEN col_d WHEN at_quantity = 'e' THEN col_e WHEN at_quantity = 'f' THEN col_f WHEN at_quantity = 'g' THEN col_g WHEN at_quantity = 'h' THEN col_h WHEN at_quantity = 'i' THEN col_i END AS quantity_text,
    CASE WHEN at_invoice_ts = 'a' THEN col_a WHEN at_invoice_ts = 'b' THEN col_b WHEN at_invoice_ts = 'c' THEN col_c WHEN at_invoice_ts = 'd' THEN col_d WHEN at_invoice_ts = 'e' THEN col_e WHEN at_invoice_ts = 'f' THEN col_f WHEN at_invoice_ts = 'g' THEN col_g WHEN at_invoice_ts = 'h' THEN col_h WHEN at_invoice_ts = 'i' THEN col_i END AS invoice_ts_text,
    CASE WHEN at_price = 'a' THEN col_a WHEN at_price = 'b' THEN col_b WHEN at_price = 'c' THEN col_c WHEN at_price = 'd' THEN col_d WHEN at_price = 'e' THEN col_e WHEN at_price = 'f' THEN col_f WHEN at_price = 'g' THEN col_g WHEN at_price = 'h' THEN col_h WHEN at_price = 'i' THEN col_i END AS price_text,
    CASE WHEN at_customer_id = 'a' THEN col_a WHEN at_customer_id = 'b' THEN col_b WHEN at_customer_id = 'c' THEN col_c WHEN at_customer_id = 'd' THEN col_d WHEN at_customer_id = 'e' THEN col_e WHEN at_customer_id = 'f' THEN col_f WHEN at_customer_id = 'g' THEN col_g WHEN at_customer_id = 'h' THEN col_h WHEN at_customer_id = 'i' THEN col_i END AS customer_id_text,
    CASE WHEN at_country = 'a' THEN col_a WHEN at_country = 'b' THEN col_b WHEN at_country = 'c' THEN col_c WHEN at_country = 'd' THEN col_d WHEN at_country = 'e' THEN col_e WHEN at_country = 'f' THEN col_f WHEN at_country = 'g' THEN col_g WHEN at_country = 'h' THEN col_h WHEN at_country = 'i' THEN col_i END AS country_text
  FROM sheet_rows r LEFT JOIN hdr USING (workbook, sheet)
  WHERE r.row_num > 1
),
parsed AS (
  SELECT workbook, sheet, row_num, header_ok,
    regexp_replace(invoice_text, '^([0-9]+)\.0$', '\1') AS invoice,
    stock_code_text AS stock_code, description_text AS description,
    CASE WHEN regexp_matches(quantity_text, '^[+-]?[0-9]+(\.0)?$') THEN TRY_CAST(regexp_replace(quantity_text, '\.0$', '') AS BIGINT) END AS quantity,
    coalesce(
      CASE WHEN regexp_matches(invoice_ts_text, '^[0-9]+(\.[0-9]+)?$')
           THEN TIMESTAMP '1899-12-30 00:00:00' + to_seconds(CAST(round(CAST(invoice_ts_text AS DOUBLE) * 86400.0) AS BIGINT)) END,
      CASE WHEN regexp_matches(invoice_ts_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
           THEN TRY_CAST(invoice_ts_text AS TIMESTAMP) END) AS invoice_ts,
    CASE WHEN regexp_matches(price_text, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(price_text AS DOUBLE) END AS price,
    CASE WHEN regexp_matches(regexp_replace(customer_id_text, '^\s+|\s+$', '', 'g'), '^[0-9]+(\.0)?$')
         THEN TRY_CAST(regexp_replace(regexp_replace(customer_id_text, '^\s+|\s+$', '', 'g'), '\.0$', '') AS BIGINT) END AS customer_id,
    country_text AS country,
    invoice_text IS NULL OR regexp_replace(invoice_text, '^\s+|\s+$', '', 'g') = '' AS no_invoice
  FROM cells
),
checked AS (
  SELECT *, CASE WHEN NOT header_ok THEN 'bad_header'
                 WHEN no_invoice THEN 'missing_invoice'
                 WHEN quantity IS NULL THEN 'bad_quantity'
                 WHEN invoice_ts IS NULL THEN 'bad_date'
                 WHEN price IS NULL THEN 'bad_price' END AS reason
  FROM parsed
)
SELECT invoice, stock_code, description, quantity, invoice_ts, price, customer_id, country
FROM checked WHERE reason IS NULL
