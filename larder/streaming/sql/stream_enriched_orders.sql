WITH sent AS (
    SELECT *, year(order_placement_date)::VARCHAR AS year
    FROM ${parsed_orders}
    WHERE order_qty > 0 AND reason IS NULL
)
SELECT order_id, order_placement_date, customer_id, product_id, order_qty, sent.read_timestamp,
    ifnull(customer_name, 'Unassigned') AS customer_name, ifnull(city, 'Unknown') AS city,
    ifnull(product, 'Unassigned') AS product, ifnull(division, 'Unassigned') AS division,
    price_inr, order_qty * price_inr AS revenue
FROM sent
LEFT JOIN ${silver_customers} USING (customer_id)
LEFT JOIN ${silver_products} USING (product_id)
LEFT JOIN ${yearly_prices} USING (product_id, year)
