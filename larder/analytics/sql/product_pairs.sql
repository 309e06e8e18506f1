WITH contents AS (
    SELECT dense_rank() OVER (ORDER BY order_id, order_placement_date) AS basket, product_id,
        count(*) OVER (PARTITION BY product_id) AS baskets
    FROM ${silver_orders} SEMI JOIN raw_products USING (product_id)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_baskets,
    count(*) / a.baskets AS confidence_a, count(*) / b.baskets AS confidence_b,
    count(*) * (SELECT max(basket) FROM contents) / (a.baskets * b.baskets) AS lift
FROM contents a JOIN contents b ON a.basket = b.basket AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
HAVING count(*) >= 3
