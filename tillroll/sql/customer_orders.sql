-- Orders of the history: (invoice, customer) with the date of its earliest line and its value.
SELECT invoice_no, customer_id, CAST(min(invoice_date) AS DATE) AS order_date, sum(line_total) AS order_value
FROM ({order_history})
WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL
GROUP BY invoice_no, customer_id
