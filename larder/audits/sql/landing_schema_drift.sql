WITH headers AS (
    SELECT file_name, modified_at, string_split(
        lower(regexp_replace(split_part(content, chr(10), 1), '^\x{FEFF}|\r$', '', 'g')), ','
    ) AS names
    FROM order_files
), named AS (
    SELECT *, unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS place FROM headers
)
SELECT column_name, count(DISTINCT file_name) AS file_count, min(modified_at) AS first_seen,
    max(modified_at) AS last_seen, first(file_name ORDER BY modified_at, file_name) AS first_file,
    min(place) AS min_position, max(place) AS max_position,
    column_name NOT IN (
        'order_id', 'order_placement_date', 'customer_id', 'product_id', 'order_qty'
    ) AS is_new
FROM named
WHERE column_name <> ''
GROUP BY column_name
