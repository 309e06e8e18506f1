WITH sold AS (
    SELECT city, date_trunc('quarter', order_placement_date)::DATE AS quarter, product_id, product,
        sum(order_qty) AS units, count(DISTINCT customer_id) AS customer_count
    FROM ${gold_order_lines}
    GROUP BY ALL
)
SELECT city, quarter,
    row_number() OVER (PARTITION BY city, quarter ORDER BY units DESC, product_id)::INT AS position,
    product_id, product, units, customer_count
FROM sold
QUALIFY position <= 10
