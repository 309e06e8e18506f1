SELECT product_id, product_code, product AS product_name, category, division
FROM ${silver_products}
GROUP BY ALL
