WITH held (table_name, key, copies) AS (
    SELECT 'raw_customers', customer_id::VARCHAR, count(*) FROM raw_customers GROUP BY 2
    UNION ALL SELECT 'silver_customers', customer_id, count(*) FROM ${silver_customers} GROUP BY 2
    UNION ALL SELECT 'raw_products', product_id, count(*) FROM raw_products GROUP BY 2
    UNION ALL SELECT 'silver_products', product_id, count(*) FROM ${silver_products} GROUP BY 2
    UNION ALL SELECT 'raw_orders', order_id, count(*) FROM raw_orders GROUP BY 2
    UNION ALL SELECT 'silver_orders', order_id, count(*) FROM ${silver_orders} GROUP BY 2
), profiled (table_name, key_column) AS (VALUES
    ('raw_customers', 'customer_id'), ('silver_customers', 'customer_id'),
    ('raw_products', 'product_id'), ('silver_products', 'product_id'),
    ('raw_orders', 'order_id'), ('silver_orders', 'order_id')
)
SELECT table_name, key_column, coalesce(sum(copies), 0)::BIGINT AS row_count,
    coalesce(sum(copies) FILTER (key IS NULL), 0)::BIGINT AS null_keys,
    count(key) AS distinct_keys, count(key) FILTER (copies > 1) AS repeated_keys,
    coalesce(max(copies) FILTER (key IS NOT NULL), 0) AS max_rows_per_key
FROM profiled LEFT JOIN held USING (table_name)
GROUP BY ALL
