SELECT * EXCLUDE (raw_date, reason)
FROM ${parsed_orders}
WHERE order_qty > 0 AND reason IS NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id, order_placement_date, product_id
    ORDER BY read_timestamp DESC, file_name DESC, order_qty DESC, customer_id DESC, file_size DESC
)
