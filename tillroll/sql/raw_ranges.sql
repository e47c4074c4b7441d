-- Smallest and largest raw quantity and price, ignoring nulls and NaN.
SELECT CAST(min(quantity) AS INTEGER) AS min_quantity, CAST(max(quantity) AS INTEGER) AS max_quantity,
       min(unit_price) AS min_unit_price, max(unit_price) AS max_unit_price
FROM ({raw_typed})
