WITH dropped AS (
    WITH raw_prices AS (SELECT *, NULL AS read_timestamp FROM ${next_bronze_prices})
    SELECT * FROM ${yearly_prices}
)
SELECT order_id, order_placement_date, fact.product_id, order_qty, fact.price_inr AS old_price,
    dropped.price_inr AS new_price, revenue AS old_revenue,
    order_qty * dropped.price_inr AS new_revenue
FROM ${mart_fact_orders} fact
JOIN dropped
    ON dropped.product_id = fact.product_id AND dropped.year::INT = year(order_placement_date)
WHERE dropped.price_inr IS DISTINCT FROM fact.price_inr
