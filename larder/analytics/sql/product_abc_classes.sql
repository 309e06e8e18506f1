WITH yearly AS (
    SELECT year(order_placement_date)::INT AS year, product_id,
        round(sum(revenue), 4)::DECIMAL(30, 4) AS amount
    FROM ${mart_fact_orders}
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER ranking AS position, sum(amount) OVER ranking AS running,
        sum(amount) OVER (PARTITION BY year) AS whole
    FROM yearly
    WHERE amount > 0
    WINDOW ranking AS (PARTITION BY year ORDER BY amount DESC, product_id)
)
SELECT year, product_id, amount::DOUBLE AS revenue, position, running / whole AS cumulative_share,
    CASE
        WHEN running - amount < whole * 0.8 THEN 'A'
        WHEN running - amount < whole * 0.95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
