-- Rows of each normalized table.
SELECT 'customers' AS table_name, (SELECT count(*) FROM ({customers_from_kept})) AS row_count
UNION ALL SELECT 'products', (SELECT count(*) FROM ({products_from_kept}))
UNION ALL SELECT 'orders', (SELECT count(*) FROM ({orders_from_kept}))
UNION ALL SELECT 'order_items', (SELECT count(*) FROM ({stripped_kept_lines}))
