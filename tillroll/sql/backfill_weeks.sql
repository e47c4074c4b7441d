-- Closed weeks (before the week of 2023-06-30) holding new lines received after the cutoff, with weekly totals.
WITH k AS ({stripped_kept_lines}),
late AS (
  SELECT DISTINCT k.stock_code, CAST(date_trunc('week', bo.invoice_date) AS DATE) AS week_start
  FROM k JOIN ({orders_from_kept}) bo USING (invoice_no)
  WHERE k.quantity IS NOT NULL AND k.unit_price IS NOT NULL AND k.stock_code IS NOT NULL
    AND bo.invoice_date IS NOT NULL
    AND k.invoice_no NOT IN (SELECT invoice_no FROM loaded_orders)
    AND k.received_at > TIMESTAMP '2023-06-30 00:00:00')
SELECT w.* FROM ({weekly_demand}) w JOIN late USING (stock_code, week_start)
WHERE w.week_start < DATE '2023-06-26'
