WITH lines AS ${silver_orders}, orphans AS (
    SELECT 'customer_id' AS key_column, customer_id AS key_value, *
    FROM lines ANTI JOIN raw_customers known ON known.customer_id::VARCHAR = lines.customer_id
    UNION ALL
    SELECT 'product_id', product_id, * FROM lines ANTI JOIN raw_products USING (product_id)
)
SELECT key_column, key_value, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
    sum(order_qty) AS units, min(order_placement_date) AS first_date,
    max(order_placement_date) AS last_date,
    key_column = 'product_id' AND key_value IN ('88888888', '99999999') AS is_placeholder
FROM orphans
GROUP BY key_column, key_value
