-- Sales per month and country, per month, per country and in all.
WITH bo AS ({orders_from_kept}),
lines AS (
  SELECT o.invoice_no, o.customer_id, CAST(o.invoice_date AS TIMESTAMP) AS invoice_date, o.country, i.quantity,
         CAST(i.quantity * CAST(i.unit_price AS DECIMAL(10,2)) AS DECIMAL(12,2)) AS line_total
  FROM loaded_order_items i JOIN loaded_orders o USING (order_id)
  UNION ALL
  SELECT h.invoice_no, h.customer_id, h.invoice_date, bo.country, h.quantity, h.line_total
  FROM ({order_history}) h JOIN bo USING (invoice_no) WHERE h.source = 'new')
SELECT CASE GROUPING(month, country) WHEN 0 THEN 'month_country' WHEN 1 THEN 'month' WHEN 2 THEN 'country' ELSE 'all' END AS level,
       month, country, count(DISTINCT invoice_no) AS orders, count(DISTINCT customer_id) AS customers,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(line_total) AS DECIMAL(22,2)) AS revenue
FROM (SELECT *, CAST(date_trunc('month', invoice_date) AS DATE) AS month FROM lines WHERE invoice_date IS NOT NULL)
GROUP BY CUBE (month, country)
