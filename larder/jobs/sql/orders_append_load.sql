SELECT order_id, order_placement_date, customer_id, product_id, order_qty,
    reason IS DISTINCT FROM 'bad_customer' AS is_valid_customer,
    read_timestamp, file_name, file_size
FROM ${parsed_orders}
WHERE order_qty > 0
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id, order_placement_date, customer_id, product_id, order_qty
    ORDER BY read_timestamp DESC, file_name DESC, file_size DESC
)
