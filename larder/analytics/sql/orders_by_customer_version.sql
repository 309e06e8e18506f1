SELECT order_id, order_placement_date, lines.customer_id, product_id, order_qty,
    version AS customer_version, customer_name, city
FROM ${silver_orders} lines
ASOF LEFT JOIN ${customer_history} versions
    ON versions.customer_id = lines.customer_id
    AND order_placement_date + INTERVAL 1 DAY > valid_from
