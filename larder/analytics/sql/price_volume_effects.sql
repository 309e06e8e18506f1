WITH yearly AS (
    SELECT product_id, year(order_placement_date)::INT AS year, sum(order_qty) AS units, price_inr
    FROM ${mart_fact_orders}
    WHERE price_inr > 0
    GROUP BY ALL
)
SELECT own.*, earlier.units AS previous_units, earlier.price_inr AS previous_price,
    (own.units - earlier.units) * earlier.price_inr AS volume_effect,
    (own.price_inr - earlier.price_inr) * own.units AS price_effect
FROM yearly own
JOIN yearly earlier ON earlier.product_id = own.product_id AND earlier.year = own.year - 1
