-- One row per stripped stock code: latest description and median line price.
SELECT stock_code,
       arg_max(description, (invoice_date IS NULL, invoice_date, sheet_no, row_no)) FILTER (WHERE description IS NOT NULL) AS description,
       median(unit_price) AS unit_price
FROM ({titled_kept_lines})
WHERE stock_code IS NOT NULL
GROUP BY stock_code
