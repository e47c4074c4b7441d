-- Features and known churn target per customer at the training snapshot {snapshot}.
WITH r AS ({rfm_at_snapshot}), a AS ({activity_at_snapshot}), rr AS ({return_rate_at_snapshot}),
t AS ({churn_target_at_snapshot})
SELECT r.customer_id, r.recency_days, r.frequency, r.monetary_value, a.avg_order_value, a.days_active,
       coalesce(rr.return_rate, CAST(0 AS DECIMAL(5,4))) AS return_rate, t.churned
FROM r JOIN a USING (customer_id) LEFT JOIN rr USING (customer_id) JOIN t USING (customer_id)
WHERE t.churned IS NOT NULL
