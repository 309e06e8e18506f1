SELECT name AS key_column, value AS key_value, count(*) AS row_estimate
FROM (UNPIVOT raw_orders ON customer_id, product_id)
GROUP BY name, value
HAVING count(*) * 100 >= (SELECT count(*) FROM raw_orders)
