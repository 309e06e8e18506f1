WITH latest AS (
    SELECT * FROM raw_products
    QUALIFY 1 = row_number() OVER (
        PARTITION BY product_id
        ORDER BY read_timestamp DESC, file_name DESC, product_name DESC NULLS LAST,
            category DESC NULLS LAST, file_size DESC
    )
), corrected AS (
    SELECT * EXCLUDE (category),
        regexp_replace(product_name, 'protien', 'Protein', 'gi') AS product,
        regexp_replace(
            array_to_string(
                [upper(word[1]) || lower(word[2:]) FOR word IN string_split(category, ' ')], ' '
            ),
            'protien', 'Protein', 'gi'
        ) AS category
    FROM latest
)
SELECT product_id, sha256(product) AS product_code, product,
    regexp_extract(product, '\(([^)]*)\)', 1) AS variant, category,
    CASE category
        WHEN 'Energy Bars' THEN 'Nutrition Bars'
        WHEN 'Protein Bars' THEN 'Nutrition Bars'
        WHEN 'Granola & Cereals' THEN 'Breakfast Foods'
        WHEN 'Recovery Dairy' THEN 'Dairy & Recovery'
        WHEN 'Healthy Snacks' THEN 'Healthy Snacks'
        WHEN 'Electrolyte Mix' THEN 'Hydration & Electrolytes'
        ELSE 'Other'
    END AS division,
    coalesce(product_id SIMILAR TO '\d+', false) AS is_valid_product_id,
    read_timestamp, file_name, file_size
FROM corrected
