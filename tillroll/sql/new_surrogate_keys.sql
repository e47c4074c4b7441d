-- Ids given to new orders and new order lines.
SELECT 'orders' AS table_name, invoice_no AS source_key, order_id AS new_id FROM ({new_orders})
UNION ALL
SELECT 'order_items', CAST(row_no AS VARCHAR), item_id FROM ({new_order_items_with_rows})
