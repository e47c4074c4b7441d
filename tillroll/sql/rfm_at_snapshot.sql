-- Recency, frequency and spend per customer at the snapshot {snapshot}.
SELECT customer_id, DATE '{snapshot}' AS snapshot_date,
       CAST(DATE '{snapshot}' - max(order_date) AS INTEGER) AS recency_days,
       CAST(count(DISTINCT invoice_no) AS INTEGER) AS frequency,
       CAST(coalesce(sum(order_value), 0) AS DECIMAL(12,2)) AS monetary_value
FROM ({customer_orders})
WHERE order_date <= DATE '{snapshot}'
GROUP BY customer_id
