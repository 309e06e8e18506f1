WITH RECURSIVE named AS (
    SELECT DISTINCT product_id,
        nullif(regexp_replace(product_name, 'protien', 'Protein', 'gi'), '') AS name
    FROM raw_products
    WHERE product_id IS NOT NULL
), reached (product_id, member) AS (
    SELECT product_id, product_id FROM named
    UNION
    SELECT reached.product_id, other.product_id
    FROM reached
    JOIN named own ON own.product_id = reached.member
    JOIN named other ON other.name = own.name
)
SELECT product_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY product_id
