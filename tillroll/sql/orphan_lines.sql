-- Kept lines whose invoice maps to no order.
SELECT row_no, sheet_no, invoice_no, stock_code, quantity, unit_price FROM ({resolved_lines}) WHERE order_id IS NULL
