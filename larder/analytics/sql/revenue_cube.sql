WITH lines AS (
    SELECT fact.*, year(order_placement_date)::INT AS year,
        ifnull(division, 'Unassigned') AS division, ifnull(city, 'Unknown') AS city
    FROM ${mart_fact_orders} fact
    LEFT JOIN ${dim_products} USING (product_id)
    LEFT JOIN ${dim_customers} USING (customer_id)
)
SELECT year, division, city, count(*) AS line_count, count(price_inr) AS priced_lines,
    count(DISTINCT order_id) AS order_count, sum(order_qty) AS units,
    coalesce(sum(revenue), 0) AS revenue
FROM lines
GROUP BY CUBE (year, division, city)
HAVING count(*) > 0
