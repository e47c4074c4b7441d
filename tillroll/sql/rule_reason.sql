-- Raw lines tagged with the first row rule they fail (null when none).
SELECT *,
       CASE WHEN starts_with(invoice_no, 'C') THEN 'cancellation'
            WHEN customer_id IS NULL THEN 'missing_customer'
            WHEN quantity <= 0 THEN 'bad_quantity'
            WHEN unit_price <= 0 THEN 'bad_price'
            WHEN stock_code IN ('POST', 'D', 'M', 'BANK CHARGES', 'CRUK', 'C2', 'DOT') THEN 'non_product'
       END AS reason
FROM ({raw_typed})
