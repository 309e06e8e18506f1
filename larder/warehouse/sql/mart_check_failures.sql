WITH customers AS ${dim_customers}, products AS ${dim_products}, fact AS ${mart_fact_orders},
cells (table_name, column_name, value) AS (
    SELECT 'dim_customers', 'customer_id', customer_id FROM customers
    UNION ALL SELECT 'dim_products', 'product_id', product_id FROM products
    UNION ALL SELECT 'mart_fact_orders', 'order_line_id', order_line_id FROM fact
    UNION ALL SELECT 'mart_fact_orders', 'order_id', order_id FROM fact
    UNION ALL SELECT 'mart_fact_orders', 'customer_id', customer_id FROM fact
    UNION ALL SELECT 'mart_fact_orders', 'product_id', product_id FROM fact
    UNION ALL SELECT 'mart_fact_orders', 'order_qty', order_qty::VARCHAR FROM fact
), counted AS (
    SELECT table_name, column_name, check_name, severity, value, count(*) AS row_count
    FROM ${declared_checks} JOIN cells USING (table_name, column_name)
    GROUP BY ALL
)
SELECT * FROM counted WHERE check_name = 'not_null' AND value IS NULL
UNION ALL
SELECT * FROM counted WHERE check_name = 'unique' AND value IS NOT NULL AND row_count > 1
UNION ALL
SELECT * FROM counted ANTI JOIN (FROM cells WHERE table_name LIKE 'dim%') USING (column_name, value)
WHERE check_name = 'relationships' AND value IS NOT NULL
