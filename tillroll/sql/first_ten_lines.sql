-- The first ten raw lines in source order, as stored.
SELECT * FROM invoice_lines ORDER BY sheet_no, row_no LIMIT 10
