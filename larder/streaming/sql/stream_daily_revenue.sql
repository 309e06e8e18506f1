SELECT order_placement_date, ifnull(division, 'Unassigned') AS division, count(*) AS line_count,
    sum(order_qty) AS units, coalesce(sum(revenue), 0) AS revenue
FROM ${mart_fact_orders} LEFT JOIN ${dim_products} USING (product_id)
GROUP BY ALL
