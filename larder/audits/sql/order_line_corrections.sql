WITH sent AS (
    SELECT * FROM ${parsed_orders} WHERE order_qty > 0 AND reason IS NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id, order_placement_date, product_id, read_timestamp
        ORDER BY file_name DESC, order_qty DESC, customer_id DESC
    )
), steps AS (
    SELECT order_id, order_placement_date, product_id, read_timestamp AS corrected_at,
        lag(customer_id) OVER line AS old_customer_id, customer_id AS new_customer_id,
        lag(order_qty) OVER line AS old_qty, order_qty AS new_qty
    FROM sent
    WINDOW line AS (PARTITION BY order_id, order_placement_date, product_id ORDER BY read_timestamp)
)
SELECT order_id, order_placement_date, product_id,
    row_number() OVER line::INT AS correction,
    corrected_at, old_customer_id, new_customer_id, old_qty, new_qty
FROM steps
WHERE old_customer_id <> new_customer_id OR old_qty <> new_qty
WINDOW line AS (PARTITION BY order_id, order_placement_date, product_id ORDER BY corrected_at)
