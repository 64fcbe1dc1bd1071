-- Clean lines tagged history or label window.
WITH {clean}
SELECT *, CASE WHEN invoice_ts < TIMESTAMP '2011-06-09 00:00:00' THEN 'history' ELSE 'label' END AS "window"
FROM clean WHERE invoice_ts <= TIMESTAMP '2011-12-06 00:00:00'
