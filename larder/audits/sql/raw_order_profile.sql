WITH cells AS (
    FROM raw_orders UNPIVOT INCLUDE NULLS (
        value FOR column_name
        IN (order_id, order_placement_date, customer_id, product_id, order_qty)
    )
), profiled (column_name) AS (
    VALUES ('order_id'), ('order_placement_date'), ('customer_id'), ('product_id'), ('order_qty')
)
SELECT column_name, count(file_name) AS row_count, count(file_name) - count(value) AS null_count,
    count(*) FILTER (value SIMILAR TO '[ \t\r\n]*') AS blank_count,
    count(*) FILTER (
        regexp_matches(value, '^[ \t\r\n]|[ \t\r\n]$') AND value NOT SIMILAR TO '[ \t\r\n]*'
    ) AS padded_count,
    count(DISTINCT value) AS distinct_count, min(length(value))::INT AS min_length,
    max(length(value))::INT AS max_length
FROM profiled LEFT JOIN cells USING (column_name)
GROUP BY column_name
