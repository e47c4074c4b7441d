-- New products with the load time and active flag.
SELECT stock_code, true AS is_active, TIMESTAMP '2024-03-01 00:00:00' AS created_at FROM ({new_products})
