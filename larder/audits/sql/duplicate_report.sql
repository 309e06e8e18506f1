SELECT row_number() OVER (ORDER BY count(*) DESC, order_id, product_id)::INT AS position,
    order_id, product_id, count(*) AS row_count
FROM ${silver_orders}
GROUP BY order_id, product_id
HAVING count(*) > 1
QUALIFY position <= 10
