WITH starts AS (
    SELECT *, lag(gross_price) OVER (PARTITION BY product_id ORDER BY price_date) AS previous_price
    FROM ${list_prices}
    QUALIFY gross_price IS DISTINCT FROM previous_price
)
SELECT product_id, price_date AS valid_from,
    lead(price_date) OVER (PARTITION BY product_id ORDER BY price_date) AS valid_to,
    gross_price, previous_price
FROM starts
