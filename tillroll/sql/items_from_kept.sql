-- One row per kept line with invoice, stripped stock code, quantity and price.
SELECT row_no, sheet_no, invoice_no, stock_code, quantity, unit_price FROM ({stripped_kept_lines})
