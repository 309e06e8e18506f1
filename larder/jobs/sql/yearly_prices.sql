SELECT product_id, product_code, year(month)::VARCHAR AS year,
    first(gross_price ORDER BY gross_price = 0, month DESC, gross_price DESC) AS price_inr
FROM ${silver_prices}
WHERE month IS NOT NULL
GROUP BY ALL
