-- New rows with a null in a required column.
SELECT 'customers' AS table_name, customer_id AS row_key, 'customer_id' AS column_name FROM ({new_customers}) WHERE customer_id IS NULL
UNION ALL SELECT 'products', stock_code, 'stock_code' FROM ({new_products}) WHERE stock_code IS NULL
UNION ALL SELECT 'products', stock_code, 'description' FROM ({new_products}) WHERE description IS NULL
UNION ALL SELECT 'orders', invoice_no, 'invoice_no' FROM ({new_orders}) WHERE invoice_no IS NULL
UNION ALL SELECT 'orders', invoice_no, 'invoice_date' FROM ({new_orders}) WHERE invoice_date IS NULL
UNION ALL SELECT 'order_items', CAST(row_no AS VARCHAR), 'quantity' FROM ({new_order_items_with_rows}) WHERE quantity IS NULL
UNION ALL SELECT 'order_items', CAST(row_no AS VARCHAR), 'unit_price' FROM ({new_order_items_with_rows}) WHERE unit_price IS NULL
