WITH priced AS (
    SELECT year, count(*) AS products, count(DISTINCT product_code) AS codes
    FROM ${yearly_prices} GROUP BY year
), ordered AS (
    SELECT order_year AS year, count(*) AS products, count(*) - count(price_inr) AS unpriced
    FROM ${price_join_diagnostic} GROUP BY order_year
)
SELECT row_number() OVER (ORDER BY year::INT)::INT AS position, year,
    coalesce(priced.products, 0) AS priced_products, coalesce(codes, 0) AS product_codes,
    coalesce(ordered.products, 0) AS ordered_products, coalesce(unpriced, 0) AS unpriced_products
FROM priced FULL JOIN ordered USING (year)
