-- Built orders not yet stored, numbered after the stored maximum in invoice order.
WITH b AS ({orders_from_kept}),
known AS (SELECT customer_id FROM loaded_customers UNION SELECT customer_id FROM ({customers_from_kept}))
SELECT (SELECT coalesce(max(order_id), 0) FROM loaded_orders)
         + row_number() OVER (ORDER BY CAST(b.invoice_no AS BLOB)) AS order_id,
       b.invoice_no, b.customer_id, b.invoice_date, b.country,
       CASE WHEN b.invoice_date IS NULL THEN 'not_null'
            WHEN length(b.invoice_no) > 20 OR length(b.country) > 100 THEN 'too_long'
            WHEN b.customer_id IS NOT NULL AND b.customer_id NOT IN (SELECT customer_id FROM known) THEN 'foreign_key'
       END AS violation
FROM b WHERE b.invoice_no NOT IN (SELECT invoice_no FROM loaded_orders)
