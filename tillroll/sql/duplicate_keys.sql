-- Key values occurring more than once over stored and new rows of each table.
WITH k AS (
  SELECT 'customers' AS t, 'customer_id' AS c, customer_id AS v FROM loaded_customers
  UNION ALL SELECT 'customers', 'customer_id', customer_id FROM ({new_customers})
  UNION ALL SELECT 'products', 'stock_code', stock_code FROM loaded_products
  UNION ALL SELECT 'products', 'stock_code', stock_code FROM ({new_products})
  UNION ALL SELECT 'orders', 'order_id', CAST(order_id AS VARCHAR) FROM loaded_orders
  UNION ALL SELECT 'orders', 'order_id', CAST(order_id AS VARCHAR) FROM ({new_orders})
  UNION ALL SELECT 'orders', 'invoice_no', invoice_no FROM loaded_orders
  UNION ALL SELECT 'orders', 'invoice_no', invoice_no FROM ({new_orders})
  UNION ALL SELECT 'order_items', 'item_id', CAST(item_id AS VARCHAR) FROM loaded_order_items
  UNION ALL SELECT 'order_items', 'item_id', CAST(item_id AS VARCHAR) FROM ({new_order_items}))
SELECT t AS table_name, c AS key_column, v AS key_value, count(*) AS occurrences
FROM k WHERE v IS NOT NULL GROUP BY ALL HAVING count(*) > 1
