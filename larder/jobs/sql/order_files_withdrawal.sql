WITH withdrawn AS (
    SELECT file_name FROM ${redelivered_files}
    UNION
    SELECT file_name FROM raw_orders WHERE read_timestamp::DATE = '2025-07-01'
), remaining AS (
    SELECT * FROM raw_orders ANTI JOIN withdrawn USING (file_name)
), repaired AS (
    WITH raw_orders AS (FROM remaining)
    SELECT * FROM ${silver_orders}
), affected AS (
    SELECT * FROM ${silver_orders} SEMI JOIN withdrawn USING (file_name)
)
SELECT order_id, order_placement_date, product_id,
    if(repaired.file_name IS NULL, 'deleted', 'restored') AS action,
    affected.file_name AS old_file_name, affected.customer_id AS old_customer_id,
    affected.order_qty AS old_qty, repaired.file_name AS new_file_name,
    repaired.customer_id AS new_customer_id, repaired.order_qty AS new_qty
FROM affected LEFT JOIN repaired USING (order_id, order_placement_date, product_id)
