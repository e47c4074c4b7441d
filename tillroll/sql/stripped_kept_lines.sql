-- Kept lines with customer id, stock code and country stripped (description untouched).
SELECT row_no, sheet_no, invoice_no, trim(stock_code, {ws}) AS stock_code, description, quantity, invoice_date,
       unit_price, trim(customer_id, {ws}) AS customer_id, trim(country, {ws}) AS country, received_at
FROM ({lines_with_outcome})
WHERE outcome = 'kept'
