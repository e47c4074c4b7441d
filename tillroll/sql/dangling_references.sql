-- Child values, over stored and new rows, with no stored or new parent.
WITH oc AS (SELECT customer_id AS v FROM loaded_orders UNION ALL SELECT customer_id FROM ({new_orders})),
pc AS (SELECT customer_id AS v FROM loaded_customers UNION ALL SELECT customer_id FROM ({new_customers})),
io AS (SELECT order_id AS v FROM loaded_order_items UNION ALL SELECT order_id FROM ({new_order_items})),
po AS (SELECT order_id AS v FROM loaded_orders UNION ALL SELECT order_id FROM ({new_orders})),
isc AS (SELECT stock_code AS v FROM loaded_order_items UNION ALL SELECT stock_code FROM ({new_order_items})),
ps AS (SELECT stock_code AS v FROM loaded_products UNION ALL SELECT stock_code FROM ({new_products}))
SELECT 'orders' AS table_name, 'customer_id' AS column_name, v AS value, count(*) AS rows
FROM oc WHERE v IS NOT NULL AND v NOT IN (SELECT v FROM pc WHERE v IS NOT NULL) GROUP BY v
UNION ALL
SELECT 'order_items', 'order_id', CAST(v AS VARCHAR), count(*)
FROM io WHERE v IS NOT NULL AND v NOT IN (SELECT v FROM po WHERE v IS NOT NULL) GROUP BY v
UNION ALL
SELECT 'order_items', 'stock_code', v, count(*)
FROM isc WHERE v IS NOT NULL AND v NOT IN (SELECT v FROM ps WHERE v IS NOT NULL) GROUP BY v
