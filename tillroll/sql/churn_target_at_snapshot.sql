-- Whether each customer of the snapshot {snapshot} orders nothing in the next 90 days.
WITH o AS ({customer_orders}), r AS ({rfm_at_snapshot}),
ahead AS (SELECT DISTINCT customer_id FROM o
          WHERE order_date > DATE '{snapshot}' AND order_date <= DATE '{snapshot}' + INTERVAL 90 DAY),
lim AS (SELECT max(order_date) AS data_end
        FROM (SELECT CAST(min(invoice_date) AS DATE) AS order_date FROM ({order_history}) GROUP BY invoice_no))
SELECT r.customer_id, r.snapshot_date,
       CASE WHEN lim.data_end < DATE '{snapshot}' + INTERVAL 90 DAY THEN NULL ELSE a.customer_id IS NULL END AS churned
FROM r CROSS JOIN lim LEFT JOIN ahead a USING (customer_id)
