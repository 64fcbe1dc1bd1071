-- Every raw line with is_cancel: the invoice starts with an upper-case C.
SELECT *, coalesce(starts_with(invoice, 'C'), false) AS is_cancel FROM invoice_lines
