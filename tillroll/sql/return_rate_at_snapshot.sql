-- Share of cancelled invoices per customer at the snapshot {snapshot}.
WITH c AS (SELECT trim(customer_id, {ws}) AS customer_id, count(DISTINCT invoice_no) AS cancelled_invoices
           FROM ({raw_typed}) WHERE starts_with(invoice_no, 'C') AND customer_id IS NOT NULL
             AND CAST(invoice_date AS DATE) <= DATE '{snapshot}' GROUP BY 1),
r AS ({rfm_at_snapshot})
SELECT coalesce(c.customer_id, r.customer_id) AS customer_id, DATE '{snapshot}' AS snapshot_date,
       CAST(coalesce(c.cancelled_invoices, 0) AS BIGINT) AS cancelled_invoices,
       CAST(coalesce(r.frequency, 0) AS BIGINT) AS kept_invoices,
       CAST(round(coalesce(c.cancelled_invoices, 0) / (coalesce(c.cancelled_invoices, 0) + coalesce(r.frequency, 0)), 4)
            AS DECIMAL(5,4)) AS return_rate
FROM c FULL OUTER JOIN r USING (customer_id)
WHERE coalesce(c.cancelled_invoices, 0) + coalesce(r.frequency, 0) > 0
