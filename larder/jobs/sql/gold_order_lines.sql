SELECT order_id, order_placement_date, customer_id, product_id, order_qty,
    ifnull(customer_name, 'Unassigned') AS customer_name, ifnull(city, 'Unknown') AS city,
    ifnull(market, 'Unknown') AS market, ifnull(product, 'Unassigned') AS product,
    ifnull(category, 'Unassigned') AS category, ifnull(division, 'Unassigned') AS division
FROM ${silver_orders}
LEFT JOIN ${silver_customers} USING (customer_id)
LEFT JOIN ${silver_products} USING (product_id)
