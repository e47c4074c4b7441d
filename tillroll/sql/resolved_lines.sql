-- Each kept line with the order id of its invoice from stored and new orders (smallest id).
WITH imap AS (SELECT invoice_no, min(order_id) AS order_id FROM (
                SELECT invoice_no, order_id FROM loaded_orders UNION ALL SELECT invoice_no, order_id FROM ({new_orders}))
              GROUP BY invoice_no)
SELECT k.row_no, k.sheet_no, k.invoice_no, m.order_id, k.stock_code, k.quantity, k.unit_price
FROM ({stripped_kept_lines}) k LEFT JOIN imap m ON k.invoice_no = m.invoice_no
