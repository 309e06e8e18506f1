WITH centred AS (
    SELECT product_id, ln(order_qty) - avg(ln(order_qty)) OVER product AS y,
        ln(gross_price) - avg(ln(gross_price)) OVER product AS x,
        min(gross_price) OVER product < max(gross_price) OVER product AS varies
    FROM ${revenue_at_monthly_price} ANTI JOIN ${price_spikes} USING (product_id, gross_price)
    WHERE gross_price IS NOT NULL
    WINDOW product AS (PARTITION BY product_id)
)
SELECT division, count(*) AS line_count, count(DISTINCT product_id) AS product_count,
    CASE WHEN bool_or(varies) THEN sum(x * y) / sum(x * x) END AS elasticity
FROM centred JOIN ${silver_products} USING (product_id)
GROUP BY division
