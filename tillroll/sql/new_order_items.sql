-- Kept lines to insert: resolved order, replays of stored lines skipped, ids in source order.
WITH imap AS (SELECT invoice_no, min(order_id) AS order_id FROM (
                SELECT invoice_no, order_id FROM loaded_orders UNION ALL SELECT invoice_no, order_id FROM ({new_orders}))
              GROUP BY invoice_no),
c AS (SELECT k.row_no, k.sheet_no, m.order_id, k.stock_code, k.quantity,
             CAST(CAST(k.unit_price AS VARCHAR) AS DECIMAL(10,2)) AS unit_price, k.unit_price AS source_price
      FROM ({stripped_kept_lines}) k JOIN imap m USING (invoice_no)),
r AS (SELECT *, row_number() OVER (PARTITION BY order_id, stock_code, quantity, unit_price ORDER BY sheet_no, row_no) AS k
      FROM c),
s AS (SELECT order_id, stock_code, quantity, unit_price, count(*) AS n FROM loaded_order_items GROUP BY ALL),
keep AS (SELECT r.* FROM r LEFT JOIN s ON r.order_id IS NOT DISTINCT FROM s.order_id
           AND r.stock_code IS NOT DISTINCT FROM s.stock_code AND r.quantity IS NOT DISTINCT FROM s.quantity
           AND r.unit_price IS NOT DISTINCT FROM s.unit_price
         WHERE r.k > coalesce(s.n, 0)),
known AS (SELECT stock_code FROM loaded_products UNION SELECT stock_code FROM ({products_from_kept}))
SELECT (SELECT coalesce(max(item_id), 0) FROM loaded_order_items) + row_number() OVER (ORDER BY sheet_no, row_no) AS item_id,
       order_id, stock_code, quantity, unit_price,
       CAST(quantity * unit_price AS DECIMAL(12,2)) AS line_total,
       CASE WHEN quantity IS NULL OR source_price IS NULL THEN 'not_null'
            WHEN length(stock_code) > 20 THEN 'too_long'
            WHEN stock_code IS NOT NULL AND stock_code NOT IN (SELECT stock_code FROM known) THEN 'foreign_key' END AS violation
FROM keep
