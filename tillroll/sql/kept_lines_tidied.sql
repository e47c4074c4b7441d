-- Kept lines with tidied text, all input columns.
SELECT row_no, sheet_no, invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id,
       country, received_at
FROM ({titled_kept_lines})
