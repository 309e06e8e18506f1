SELECT product_id, product_code, month_date AS month, coalesce(price, 0) AS gross_price,
    price IS NULL AS price_imputed, sent.read_timestamp, sent.file_name, sent.file_size
FROM ${parsed_prices} sent JOIN ${silver_products} USING (product_id)
