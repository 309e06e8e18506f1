WITH cells AS (
    FROM ${next_bronze_prices}
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (product_id, month, gross_price))
)
SELECT file_name, column_name, count(value) AS value_count,
    CASE count(value)
        WHEN 0 THEN 'string'
        WHEN count_if(value SIMILAR TO '-?\d{1,18}') THEN 'bigint'
        WHEN count_if(value SIMILAR TO '-?\d+(\.\d+)?') THEN 'double'
        WHEN count(try_cast(value AS DATE)) FILTER (
            value SIMILAR TO '\d{4}-\d\d-\d\d' AND value >= '0001'
        ) THEN 'date'
        ELSE 'string'
    END AS inferred_type
FROM cells
GROUP BY column_name, ROLLUP (file_name)
