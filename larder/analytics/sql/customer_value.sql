WITH fact AS ${mart_fact_orders}
SELECT customer_id, city, count(DISTINCT order_id) AS order_count,
    count(DISTINCT product_id) AS product_count, coalesce(sum(order_qty), 0) AS units,
    coalesce(sum(revenue), 0) AS revenue, min(order_placement_date) AS first_date,
    max(order_placement_date) AS last_date,
    ((SELECT max(order_placement_date) FROM fact) - last_date)::INT AS recency_days
FROM ${dim_customers} LEFT JOIN fact USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY customer_id, city
