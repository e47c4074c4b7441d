-- Invoice number to order id of every stored order.
SELECT invoice_no, order_id FROM loaded_orders
