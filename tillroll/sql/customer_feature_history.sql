-- RFM and activity features at every month end from 2022-01-31 to 2023-11-30.
WITH o AS ({customer_orders}),
s AS (SELECT CAST(unnest(generate_series(DATE '2022-02-01', DATE '2023-12-01', INTERVAL 1 MONTH)) - INTERVAL 1 DAY AS DATE)
        AS snapshot_date),
r AS (SELECT s.snapshot_date, o.customer_id, max(o.order_date) AS last, count(DISTINCT o.invoice_no) AS freq,
             sum(o.order_value) AS money
      FROM s JOIN o ON o.order_date <= s.snapshot_date GROUP BY 1, 2),
h AS (SELECT customer_id, CAST(invoice_date AS DATE) AS d FROM ({order_history})
      WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL),
a AS (SELECT s.snapshot_date, h.customer_id, count(DISTINCT h.d) AS days FROM s JOIN h ON h.d <= s.snapshot_date
      GROUP BY 1, 2)
SELECT r.customer_id, r.snapshot_date, CAST(r.snapshot_date - r.last AS INTEGER) AS recency_days,
       CAST(r.freq AS INTEGER) AS frequency, CAST(r.money AS DECIMAL(12,2)) AS monetary_value,
       CAST(CAST(sign(CAST(r.money * 100 AS HUGEINT)) * ((2 * abs(CAST(r.money * 100 AS HUGEINT)) + r.freq) // (2 * r.freq)) AS DECIMAL(18,0)) / 100
            AS DECIMAL(10,2)) AS avg_order_value,
       CAST(coalesce(a.days, 0) AS INTEGER) AS days_active
FROM r LEFT JOIN a USING (snapshot_date, customer_id)
