-- First 20 distinct invoice numbers and stock codes by first appearance.
SELECT column_name, CAST(rank AS INTEGER) AS rank, value FROM (
  SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY p) AS rank FROM (
    SELECT 'invoice_no' AS column_name, invoice_no AS value, min((sheet_no, row_no)) AS p FROM invoice_lines GROUP BY invoice_no
    UNION ALL
    SELECT 'stock_code', stock_code, min((sheet_no, row_no)) FROM invoice_lines GROUP BY stock_code
  )
) WHERE rank <= 20
