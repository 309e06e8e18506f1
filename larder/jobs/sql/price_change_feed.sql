WITH earlier AS (
    SELECT product_id, product_code, month, max(gross_price) AS gross_price
    FROM ${silver_prices} WHERE month IS NOT NULL GROUP BY ALL
), later AS (
    WITH raw_prices AS (SELECT *, NULL AS read_timestamp FROM ${next_bronze_prices})
    SELECT product_id, product_code, month, max(gross_price) AS gross_price
    FROM ${silver_prices} WHERE month IS NOT NULL GROUP BY ALL
)
SELECT later.*, if(earlier.month IS NULL, 'insert', 'update_postimage') AS change_type
FROM later
LEFT JOIN earlier ON earlier.product_id = later.product_id AND earlier.month = later.month
WHERE earlier.gross_price IS DISTINCT FROM later.gross_price
UNION ALL
SELECT earlier.*, if(later.month IS NULL, 'delete', 'update_preimage')
FROM earlier
LEFT JOIN later ON earlier.product_id = later.product_id AND earlier.month = later.month
WHERE earlier.gross_price IS DISTINCT FROM later.gross_price
