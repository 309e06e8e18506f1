WITH prices AS ${yearly_prices}, ordered AS (
    SELECT product_id, year(order_placement_date)::VARCHAR AS order_year, count(*) AS line_count
    FROM ${silver_orders} GROUP BY ALL
)
SELECT ordered.product_id, order_year, prices.product_id AS pricing_product_id,
    prices.year AS pricing_year, price_inr, line_count,
    CASE
        WHEN price_inr > 0 THEN 'priced'
        WHEN price_inr = 0 THEN 'zero_price'
        WHEN NOT EXISTS (FROM raw_products known WHERE known.product_id = ordered.product_id)
            THEN 'unknown_product'
        WHEN ordered.product_id IN (SELECT product_id FROM prices) THEN 'other_years_only'
        ELSE 'never_priced'
    END AS outcome
FROM ordered LEFT JOIN prices ON prices.product_id = ordered.product_id AND prices.year = order_year
