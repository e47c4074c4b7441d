-- Units and revenue per product and Monday week of the order history.
SELECT stock_code, CAST(date_trunc('week', invoice_date) AS DATE) AS week_start,
       CAST(sum(quantity) AS INTEGER) AS units_sold, CAST(sum(line_total) AS DECIMAL(12,2)) AS revenue
FROM ({order_history})
WHERE invoice_date IS NOT NULL AND stock_code IS NOT NULL
GROUP BY 1, 2
