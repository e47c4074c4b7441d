-- Every raw line with customer id, stock code, country and description stripped.
SELECT row_no, sheet_no, invoice_no, trim(stock_code, {ws}) AS stock_code, trim(description, {ws}) AS description,
       quantity, invoice_date, unit_price, trim(customer_id, {ws}) AS customer_id, trim(country, {ws}) AS country,
       received_at
FROM invoice_lines
