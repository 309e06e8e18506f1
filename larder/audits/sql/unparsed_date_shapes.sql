WITH unread (source, raw) AS (
    SELECT 'orders', raw_date FROM ${parsed_orders} WHERE order_placement_date IS NULL
    UNION ALL SELECT 'prices', month FROM ${parsed_prices} WHERE month_date IS NULL
)
SELECT source,
    regexp_replace(regexp_replace(raw, '[0-9]', '9', 'g'), '[A-Za-z]', 'a', 'g') AS shape,
    count(*) AS row_count, min(raw) AS example
FROM unread
GROUP BY ALL
