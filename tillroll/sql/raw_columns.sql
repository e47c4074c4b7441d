-- Per raw column: position, type name, filled count and row count.
WITH n AS ({raw_profile}), t AS (SELECT count(*) AS row_count FROM invoice_lines)
SELECT CAST(v.position AS INTEGER) AS position, v.column_name, v.data_type,
       CAST(t.row_count - n.null_count AS BIGINT) AS non_null_count, CAST(t.row_count AS BIGINT) AS row_count
FROM (VALUES (1, 'row_no', 'bigint'), (2, 'sheet_no', 'int'), (3, 'invoice_no', 'string'), (4, 'stock_code', 'string'),
             (5, 'description', 'string'), (6, 'quantity', 'int'), (7, 'invoice_date', 'timestamp_ntz'),
             (8, 'unit_price', 'double'), (9, 'customer_id', 'string'), (10, 'country', 'string'),
             (11, 'received_at', 'timestamp_ntz')) v(position, column_name, data_type)
JOIN n USING (column_name) CROSS JOIN t
