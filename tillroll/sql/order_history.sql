-- Stored order lines with their stored order, plus new lines from kept lines of invoices not stored.
WITH bo AS ({orders_from_kept}),
stored AS (
  SELECT o.invoice_no, o.customer_id, CAST(o.invoice_date AS TIMESTAMP) AS invoice_date, i.stock_code, i.quantity,
         CAST(i.unit_price AS DECIMAL(10,2)) AS unit_price,
         CAST(i.quantity * CAST(i.unit_price AS DECIMAL(10,2)) AS DECIMAL(12,2)) AS line_total, 'stored' AS source
  FROM loaded_order_items i JOIN loaded_orders o USING (order_id)),
newl AS (
  SELECT k.invoice_no, bo.customer_id, bo.invoice_date, k.stock_code, k.quantity,
         CAST(CAST(k.unit_price AS VARCHAR) AS DECIMAL(10,2)) AS unit_price,
         CAST(k.quantity * CAST(CAST(k.unit_price AS VARCHAR) AS DECIMAL(10,2)) AS DECIMAL(12,2)) AS line_total,
         'new' AS source
  FROM ({stripped_kept_lines}) k JOIN bo USING (invoice_no)
  WHERE k.quantity IS NOT NULL AND k.unit_price IS NOT NULL
    AND k.invoice_no NOT IN (SELECT invoice_no FROM loaded_orders))
SELECT * FROM stored UNION ALL SELECT * FROM newl
