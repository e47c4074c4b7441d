-- Stored rows failing each not-null, unique and reference check.
SELECT * FROM (VALUES
  ('customers', 'not_null', 'customer_id', (SELECT count(*) FROM loaded_customers WHERE customer_id IS NULL)),
  ('products', 'not_null', 'stock_code', (SELECT count(*) FROM loaded_products WHERE stock_code IS NULL)),
  ('products', 'not_null', 'description', (SELECT count(*) FROM loaded_products WHERE description IS NULL)),
  ('orders', 'not_null', 'order_id', (SELECT count(*) FROM loaded_orders WHERE order_id IS NULL)),
  ('orders', 'not_null', 'invoice_no', (SELECT count(*) FROM loaded_orders WHERE invoice_no IS NULL)),
  ('orders', 'not_null', 'invoice_date', (SELECT count(*) FROM loaded_orders WHERE invoice_date IS NULL)),
  ('order_items', 'not_null', 'item_id', (SELECT count(*) FROM loaded_order_items WHERE item_id IS NULL)),
  ('order_items', 'not_null', 'quantity', (SELECT count(*) FROM loaded_order_items WHERE quantity IS NULL)),
  ('order_items', 'not_null', 'unit_price', (SELECT count(*) FROM loaded_order_items WHERE unit_price IS NULL)),
  ('customers', 'unique', 'customer_id', (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) n FROM loaded_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1))),
  ('products', 'unique', 'stock_code', (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) n FROM loaded_products WHERE stock_code IS NOT NULL GROUP BY stock_code HAVING count(*) > 1))),
  ('orders', 'unique', 'order_id', (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) n FROM loaded_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1))),
  ('orders', 'unique', 'invoice_no', (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) n FROM loaded_orders WHERE invoice_no IS NOT NULL GROUP BY invoice_no HAVING count(*) > 1))),
  ('order_items', 'unique', 'item_id', (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) n FROM loaded_order_items WHERE item_id IS NOT NULL GROUP BY item_id HAVING count(*) > 1))),
  ('orders', 'foreign_key', 'customer_id', (SELECT count(*) FROM loaded_orders WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM loaded_customers WHERE customer_id IS NOT NULL))),
  ('order_items', 'foreign_key', 'order_id', (SELECT count(*) FROM loaded_order_items WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM loaded_orders WHERE order_id IS NOT NULL))),
  ('order_items', 'foreign_key', 'stock_code', (SELECT count(*) FROM loaded_order_items WHERE stock_code IS NOT NULL AND stock_code NOT IN (SELECT stock_code FROM loaded_products WHERE stock_code IS NOT NULL)))
) v(table_name, check_name, column_name, violating_rows)
