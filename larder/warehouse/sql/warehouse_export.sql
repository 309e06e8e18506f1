WITH filled AS (
    SELECT 'orders' AS folder, count(*) AS row_count, count(COLUMNS(*)) FROM ${silver_orders}
    UNION ALL BY NAME
    SELECT 'customers' AS folder, count(*) AS row_count, count(COLUMNS(*)) FROM ${silver_customers}
    UNION ALL BY NAME
    SELECT 'products' AS folder, count(*) AS row_count, count(COLUMNS(*)) FROM ${silver_products}
    UNION ALL BY NAME
    SELECT 'pricing' AS folder, count(*) AS row_count, count(COLUMNS(*)) FROM ${yearly_prices}
)
SELECT folder, name AS column_name, row_count, row_count - value AS null_count
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (folder, row_count)))
