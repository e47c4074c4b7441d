-- Lines received more than two days after their invoice time, per arrival date.
SELECT CAST(received_at AS DATE) AS arrival_date, count(*) AS late_lines,
       count(DISTINCT invoice_no) AS late_invoices,
       CAST(floor(max(epoch(received_at) - epoch(invoice_date)) / 86400) AS INTEGER) AS max_delay_days,
       CAST(date_trunc('week', min(invoice_date)) AS DATE) AS oldest_week
FROM invoice_lines
WHERE invoice_date IS NOT NULL AND epoch(received_at) - epoch(invoice_date) > 172800
GROUP BY 1
