SELECT 'bronze_orders' AS table_name, count(*) AS row_count FROM raw_orders
UNION ALL
SELECT unnest(['silver_orders', 'warehouse_orders', 'stg_orders']), count(*) FROM ${silver_orders}
UNION ALL SELECT 'orders_quarantine', count(*) FROM ${orders_quarantine}
UNION ALL SELECT 'silver_customers', count(*) FROM ${silver_customers}
UNION ALL SELECT 'silver_products', count(*) FROM ${silver_products}
UNION ALL SELECT 'silver_prices', count(*) FROM ${silver_prices}
UNION ALL SELECT 'yearly_prices', count(*) FROM ${yearly_prices}
UNION ALL SELECT 'gold_fact_orders', count(*) FROM ${gold_fact_orders}
UNION ALL SELECT 'dim_customers', count(*) FROM ${dim_customers}
UNION ALL SELECT 'dim_products', count(*) FROM ${dim_products}
UNION ALL SELECT 'mart_fact_orders', count(*) FROM ${mart_fact_orders}
