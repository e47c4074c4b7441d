-- Built products not yet stored, price rounded to cents, with the first violation.
SELECT stock_code, description, CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(10,2)) AS unit_price, true AS is_active,
       CASE WHEN description IS NULL THEN 'description_null' WHEN length(stock_code) > 20 THEN 'too_long' END AS violation
FROM ({products_from_kept})
WHERE stock_code NOT IN (SELECT stock_code FROM loaded_products)
