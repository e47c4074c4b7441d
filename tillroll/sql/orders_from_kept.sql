-- One row per invoice: first non-null customer, time and country in source order.
SELECT invoice_no,
       arg_min(customer_id, (sheet_no, row_no)) FILTER (WHERE customer_id IS NOT NULL) AS customer_id,
       arg_min(invoice_date, (sheet_no, row_no)) FILTER (WHERE invoice_date IS NOT NULL) AS invoice_date,
       arg_min(country, (sheet_no, row_no)) FILTER (WHERE country IS NOT NULL) AS country
FROM ({stripped_kept_lines})
WHERE invoice_no IS NOT NULL
GROUP BY invoice_no
