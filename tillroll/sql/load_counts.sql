-- Rows prepared, new and skipped per table.
WITH p AS (
  SELECT 'customers' AS table_name, (SELECT count(*) FROM ({customers_from_kept})) AS prepared, (SELECT count(*) FROM ({new_customers})) AS new_rows
  UNION ALL SELECT 'products', (SELECT count(*) FROM ({products_from_kept})), (SELECT count(*) FROM ({new_products}))
  UNION ALL SELECT 'orders', (SELECT count(*) FROM ({orders_from_kept})), (SELECT count(*) FROM ({new_orders}))
  UNION ALL SELECT 'order_items', (SELECT count(*) FROM ({resolved_lines}) WHERE order_id IS NOT NULL),
                   (SELECT count(*) FROM ({new_order_items})))
SELECT table_name, prepared, new_rows, prepared - new_rows AS skipped FROM p
