SELECT order_id, order_placement_date, customer_id, product_id, order_qty,
    median(order_qty) OVER (PARTITION BY product_id) AS median_qty
FROM ${silver_orders}
QUALIFY order_qty > 20 * median_qty
