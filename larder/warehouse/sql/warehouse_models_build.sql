SELECT 'stg_orders' AS model, 'staging' AS layer, 'view' AS materialized,
    'order_id,order_placement_date,customer_id,product_id,order_qty' AS column_names,
    count(*) AS row_count
FROM ${silver_orders}
UNION ALL
SELECT 'stg_customers', 'staging', 'view', 'customer_id,customer_name,city,market', count(*)
FROM ${silver_customers}
UNION ALL
SELECT 'stg_products', 'staging', 'view', 'product_id,product_code,product_name,category,division',
    count(*)
FROM ${silver_products}
UNION ALL
SELECT 'stg_pricing', 'staging', 'view', 'product_id,product_code,year,price_inr', count(*)
FROM ${yearly_prices}
UNION ALL
SELECT 'dim_customers', 'marts', 'table', 'customer_id,customer_name,city,market', count(*)
FROM ${dim_customers}
UNION ALL
SELECT 'dim_products', 'marts', 'table', 'product_id,product_code,product_name,category,division',
    count(*)
FROM ${dim_products}
UNION ALL
SELECT 'mart_fact_orders', 'marts', 'table',
    'order_line_id,order_id,order_placement_date,customer_id,product_id,order_qty,'
        || 'price_inr,revenue',
    count(*)
FROM ${mart_fact_orders}
