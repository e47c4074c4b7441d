-- Per raw column: type, counts, and the range of quantity and price.
WITH c AS ({raw_columns}), r AS ({raw_ranges})
SELECT c.position, c.column_name, c.data_type, c.row_count, c.non_null_count,
       c.row_count - c.non_null_count AS null_count,
       CASE c.column_name WHEN 'quantity' THEN CAST(r.min_quantity AS DOUBLE) WHEN 'unit_price' THEN r.min_unit_price END AS min_value,
       CASE c.column_name WHEN 'quantity' THEN CAST(r.max_quantity AS DOUBLE) WHEN 'unit_price' THEN r.max_unit_price END AS max_value
FROM c CROSS JOIN r
