-- Average order value and distinct purchase dates per customer at the snapshot {snapshot}.
WITH r AS ({rfm_at_snapshot}),
d AS (SELECT customer_id, CAST(count(DISTINCT CAST(invoice_date AS DATE)) AS INTEGER) AS days_active
      FROM ({order_history}) WHERE customer_id IS NOT NULL AND CAST(invoice_date AS DATE) <= DATE '{snapshot}'
      GROUP BY customer_id)
SELECT r.customer_id, r.snapshot_date,
       CAST(CAST(sign(CAST(r.monetary_value * 100 AS HUGEINT)) * ((2 * abs(CAST(r.monetary_value * 100 AS HUGEINT)) + r.frequency) // (2 * r.frequency)) AS DECIMAL(18,0)) / 100
            AS DECIMAL(10,2)) AS avg_order_value,
       coalesce(d.days_active, 0) AS days_active
FROM r LEFT JOIN d USING (customer_id)
