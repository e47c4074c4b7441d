-- Per invoice of the order history: customer, time, lines, units and total value.
WITH h AS ({order_history}),
oid AS (SELECT invoice_no, min(order_id) AS first_id FROM loaded_orders GROUP BY invoice_no),
pick AS (SELECT o.invoice_no, o.customer_id, CAST(o.invoice_date AS TIMESTAMP) AS invoice_date
         FROM loaded_orders o JOIN oid ON o.invoice_no = oid.invoice_no AND o.order_id = oid.first_id)
SELECT h.invoice_no,
       coalesce(max(p.customer_id), arg_min(h.customer_id, h.source)) AS customer_id,
       coalesce(max(p.invoice_date), min(h.invoice_date)) AS invoice_date,
       count(*) AS lines, CAST(sum(h.quantity) AS BIGINT) AS units, sum(h.line_total) AS order_value
FROM h LEFT JOIN pick p USING (invoice_no)
GROUP BY h.invoice_no
