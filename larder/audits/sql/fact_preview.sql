SELECT * FROM ${mart_fact_orders} ORDER BY order_id, order_placement_date, product_id LIMIT 10
