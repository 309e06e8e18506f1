SELECT * FROM (VALUES
    ('dim_customers', 'customer_id', 'unique', 'fail'),
    ('dim_customers', 'customer_id', 'not_null', 'fail'),
    ('dim_products', 'product_id', 'unique', 'fail'),
    ('dim_products', 'product_id', 'not_null', 'fail'),
    ('mart_fact_orders', 'order_line_id', 'unique', 'fail'),
    ('mart_fact_orders', 'order_line_id', 'not_null', 'fail'),
    ('mart_fact_orders', 'order_id', 'not_null', 'fail'),
    ('mart_fact_orders', 'customer_id', 'not_null', 'fail'),
    ('mart_fact_orders', 'customer_id', 'relationships', 'fail'),
    ('mart_fact_orders', 'product_id', 'not_null', 'fail'),
    ('mart_fact_orders', 'product_id', 'relationships', 'warn'),
    ('mart_fact_orders', 'order_qty', 'not_null', 'fail')
) checks (table_name, column_name, check_name, severity)
