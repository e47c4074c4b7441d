-- Per raw column: filled and null counts (NaN price as missing).
SELECT column_name, CAST(count(*) FILTER (WHERE NOT filled) AS BIGINT) AS null_count
FROM (
  SELECT unnest(['row_no', 'sheet_no', 'invoice_no', 'stock_code', 'description', 'quantity', 'invoice_date',
                 'unit_price', 'customer_id', 'country', 'received_at']) AS column_name,
         unnest([row_no IS NOT NULL, sheet_no IS NOT NULL, invoice_no IS NOT NULL, stock_code IS NOT NULL,
                 description IS NOT NULL, quantity IS NOT NULL, invoice_date IS NOT NULL, unit_price IS NOT NULL,
                 customer_id IS NOT NULL, country IS NOT NULL, received_at IS NOT NULL]) AS filled
  FROM ({raw_typed})
) GROUP BY column_name
