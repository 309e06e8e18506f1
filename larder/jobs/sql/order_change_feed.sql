WITH early_rows AS (
    SELECT * FROM raw_orders WHERE read_timestamp < TIMESTAMP '2025-07-01'
), earlier AS (
    WITH raw_orders AS (FROM early_rows)
    SELECT order_id, order_placement_date, customer_id, product_id, order_qty FROM ${silver_orders}
), later AS (
    SELECT order_id, order_placement_date, customer_id, product_id, order_qty FROM ${silver_orders}
), added AS (
    FROM later EXCEPT FROM earlier
)
SELECT *, 'insert' AS change_type
FROM added ANTI JOIN earlier USING (order_id, order_placement_date, product_id)
UNION ALL
SELECT *, 'update_postimage'
FROM added SEMI JOIN earlier USING (order_id, order_placement_date, product_id)
UNION ALL
SELECT *, 'update_preimage' FROM (FROM earlier EXCEPT FROM later)
