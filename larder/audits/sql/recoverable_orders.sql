WITH rejected AS (
    SELECT *, ' ' || chr(9) || chr(10) || chr(13) AS padding,
        regexp_replace(
            regexp_replace(
                trim(raw_date, padding), '(?i)^(mon|tue|wed|thu|fri|sat|sun)[a-z]*\.?,?\s*', ''
            ),
            '[ T]\d\d?:\d\d(:\d\d)?$', ''
        ) AS bare
    FROM ${parsed_orders}
    WHERE order_qty > 0 AND reason IS NOT NULL
), repaired AS (
    SELECT * EXCLUDE (raw_date, padding, bare) REPLACE (
        trim(customer_id, padding) AS customer_id,
        CASE
            WHEN bare LIKE '%0000%' THEN NULL
            WHEN bare SIMILAR TO '\d{4}([-/]\d\d?){2}'
                THEN try_strptime(bare, ['%Y-%m-%d', '%Y/%m/%d'])
            WHEN bare SIMILAR TO '(\d\d?[-/]){2}\d{4}'
                THEN try_strptime(bare, ['%d-%m-%Y', '%d/%m/%Y'])
            WHEN bare SIMILAR TO '[A-Za-z]+ \d\d?, \d{4}' THEN try_strptime(bare, '%B %d, %Y')
        END::DATE AS order_placement_date
    )
    FROM rejected
)
SELECT repaired.*
FROM repaired ANTI JOIN ${silver_orders} silver USING (order_id, order_placement_date, product_id)
WHERE customer_id SIMILAR TO '\d+'
    AND order_id IS NOT NULL AND order_placement_date IS NOT NULL AND product_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id, order_placement_date, product_id
    ORDER BY read_timestamp DESC, file_name DESC, order_qty DESC, customer_id DESC, file_size DESC,
        reason DESC
)
