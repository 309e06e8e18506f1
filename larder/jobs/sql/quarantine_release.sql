SELECT held.order_id, held.order_placement_date, held.customer_id, held.product_id, held.order_qty,
    held.reason, count(line.order_id) > 0 AS released,
    max(line.read_timestamp) AS silver_read_timestamp
FROM ${orders_quarantine} held
LEFT JOIN ${silver_orders} line
    ON line.order_id = held.order_id AND line.product_id = held.product_id
    AND line.order_placement_date >= coalesce(held.order_placement_date, DATE '0001-01-01')
    AND line.order_placement_date <= coalesce(held.order_placement_date, DATE '9999-12-31')
GROUP BY ALL
