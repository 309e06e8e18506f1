WITH stored AS (
    SELECT * FROM raw_customers WHERE customer_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_id
        ORDER BY read_timestamp DESC, file_name DESC, customer_name DESC NULLS LAST,
            city DESC NULLS LAST
    )
), updates AS (
    SELECT * FROM customer_updates WHERE customer_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_id
        ORDER BY read_timestamp DESC, file_name DESC, city DESC NULLS LAST,
            store_format DESC NULLS LAST
    )
)
SELECT customer_id, customer_name, updates.city, store_format, updates.read_timestamp,
    updates.file_name
FROM updates LEFT JOIN stored USING (customer_id)
UNION ALL
SELECT customer_id, customer_name, city, NULL, read_timestamp, file_name
FROM stored ANTI JOIN updates USING (customer_id)
