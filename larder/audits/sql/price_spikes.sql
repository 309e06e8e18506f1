WITH compared AS (
    SELECT product_id, month, gross_price,
        (
            quantile_disc(gross_price, 0.5) OVER product
            - quantile_disc(-gross_price, 0.5) OVER product
        ) / 2 AS median_price
    FROM ${silver_prices}
    WHERE gross_price > 0
    WINDOW product AS (PARTITION BY product_id)
)
SELECT DISTINCT *, if(gross_price > median_price, 'high', 'low') AS direction
FROM compared
WHERE gross_price > 5 * median_price OR median_price > 5 * gross_price
