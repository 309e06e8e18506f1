WITH files AS (
    SELECT file_name, min(read_timestamp) AS first_read, count(*) AS row_count,
        list_sort(list([order_id, order_placement_date, customer_id, product_id, order_qty]))
            AS sent
    FROM raw_orders
    GROUP BY file_name
)
SELECT file_name,
    first(file_name) OVER (PARTITION BY sent ORDER BY first_read, file_name) AS original_file,
    row_count
FROM files
QUALIFY file_name <> original_file
