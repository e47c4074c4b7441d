-- Raw lines with the declared types; a NaN price becomes null.
SELECT row_no, sheet_no, invoice_no, stock_code, description, quantity, invoice_date,
       CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS unit_price,
       customer_id, country, received_at
FROM invoice_lines
