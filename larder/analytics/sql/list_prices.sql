SELECT product_id, month AS price_date, max(gross_price) AS gross_price
FROM ${silver_prices}
WHERE month IS NOT NULL AND gross_price > 0
GROUP BY ALL
