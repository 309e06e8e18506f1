SELECT product_id, product_code, product, count(*) OVER sharing AS id_count,
    min(product_id) OVER sharing AS first_product_id
FROM ${silver_products}
WHERE product_id IS NOT NULL AND product_code IS NOT NULL
WINDOW sharing AS (PARTITION BY product_code)
QUALIFY id_count > 1
