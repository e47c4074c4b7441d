-- One row per stripped customer id: first non-null country in source order, first purchase date.
SELECT customer_id,
       arg_min(country, (sheet_no, row_no)) FILTER (WHERE country IS NOT NULL) AS country,
       CAST(min(invoice_date) AS DATE) AS first_purchase
FROM ({stripped_kept_lines})
GROUP BY customer_id
