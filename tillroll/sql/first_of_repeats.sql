-- The first line in source order of each group of repeated raw lines.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY invoice_no, stock_code, quantity, unit_price, invoice_date
                               ORDER BY sheet_no, row_no) AS rn
  FROM ({raw_typed})
) WHERE rn = 1
