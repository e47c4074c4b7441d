-- Per kept line: price rounded to cents and the line total.
SELECT row_no, CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(10,2)) AS unit_price,
       CAST(quantity * CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(10,2)) AS DECIMAL(12,2)) AS line_total
FROM ({stripped_kept_lines})
