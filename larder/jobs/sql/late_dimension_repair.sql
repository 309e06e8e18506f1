WITH early_customers AS (
    FROM raw_customers WHERE read_timestamp < TIMESTAMP '2025-07-01'
), early_products AS (
    FROM raw_products WHERE read_timestamp < TIMESTAMP '2025-07-01'
), stale AS (
    WITH raw_customers AS (FROM early_customers), raw_products AS (FROM early_products)
    SELECT * FROM ${gold_order_lines}
)
SELECT fresh.*,
    [fresh.customer_name, fresh.city, fresh.market]
        <> [stale.customer_name, stale.city, stale.market] AS customer_changed,
    [fresh.product, fresh.category, fresh.division]
        <> [stale.product, stale.category, stale.division] AS product_changed
FROM ${gold_order_lines} fresh JOIN stale USING (order_id, order_placement_date, product_id)
WHERE customer_changed OR product_changed
