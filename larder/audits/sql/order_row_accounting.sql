WITH ranked AS (
    SELECT file_name, order_qty IS NOT NULL AS kept, reason IS NULL AS is_valid,
        1 = row_number() OVER (
            PARTITION BY kept, is_valid, order_id, order_placement_date, product_id
            ORDER BY read_timestamp DESC, file_name DESC
        ) AS wins
    FROM ${parsed_orders}
)
SELECT file_name, count(*) AS raw_rows, count(*) FILTER (NOT kept) AS dropped_rows,
    count(*) FILTER (kept AND is_valid AND wins) AS silver_rows,
    count(*) FILTER (kept AND is_valid AND NOT wins) AS superseded_rows,
    count(*) FILTER (kept AND NOT is_valid AND wins) AS quarantined_rows,
    count(*) FILTER (kept AND NOT is_valid AND NOT wins) AS superseded_invalid_rows
FROM ranked
GROUP BY file_name
