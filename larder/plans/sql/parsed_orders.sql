-- Every bronze order row with its typed date and quantity, and why it is invalid, if it is.
WITH stripped AS (
    SELECT *, order_placement_date AS raw_date, trim(order_qty, ' ') AS qty_text,
        regexp_replace(
            order_placement_date, '(?i)^\s*(mon|tue|wed|thu|fri|sat|sun)[a-z]*\.?,?\s*', ''
        ) AS date_text
    FROM raw_orders
), typed AS (
    SELECT * EXCLUDE (qty_text, date_text) REPLACE (
        CASE
            WHEN date_text LIKE '%0000%' THEN NULL
            WHEN date_text SIMILAR TO '\d{4}/\d\d/\d\d' THEN try_strptime(date_text, '%Y/%m/%d')
            WHEN date_text SIMILAR TO '\d\d-\d\d-\d{4}' THEN try_strptime(date_text, '%d-%m-%Y')
            WHEN date_text SIMILAR TO '\d\d/\d\d/\d{4}' THEN try_strptime(date_text, '%d/%m/%Y')
            WHEN lower(date_text)
                = lower(strftime(try_strptime(date_text, '%B %d, %Y'), '%B %d, %Y'))
                THEN try_strptime(date_text, '%B %d, %Y')
        END::DATE AS order_placement_date,
        CASE WHEN qty_text SIMILAR TO '\d+(\.\d+)?' THEN nullif(qty_text::DOUBLE, 0) END
            AS order_qty
    )
    FROM stripped
)
SELECT *,
    CASE
        WHEN customer_id IS NULL OR customer_id NOT SIMILAR TO '\d+' THEN 'bad_customer'
        WHEN order_placement_date IS NULL THEN 'bad_date'
        WHEN order_id IS NULL OR product_id IS NULL THEN 'missing_key'
    END AS reason
FROM typed
