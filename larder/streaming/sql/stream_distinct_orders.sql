SELECT DISTINCT order_id, order_placement_date, customer_id, product_id, order_qty
FROM ${parsed_orders}
WHERE order_qty > 0
