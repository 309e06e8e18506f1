SELECT * FROM ${gold_order_lines}
QUALIFY product_id = min(product_id) OVER (PARTITION BY order_id, order_placement_date)
