-- The exact numbers that approx_active_customers estimates.
WITH lines AS (
    SELECT ifnull(division, 'Unassigned') AS division, customer_id,
        date_trunc('month', order_placement_date)::DATE AS month
    FROM ${silver_orders} LEFT JOIN ${silver_products} USING (product_id)
)
SELECT division, month, count(*) AS line_count, count(DISTINCT customer_id) AS customers
FROM lines
GROUP BY CUBE (division, month)
HAVING count(*) > 0
