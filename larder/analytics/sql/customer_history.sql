WITH seen AS (
    SELECT * FROM ${tidy_customers} WHERE customer_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_id, read_timestamp
        ORDER BY file_name DESC, customer_name DESC NULLS LAST, city DESC NULLS LAST
    )
), starts AS (
    SELECT * FROM seen
    QUALIFY [tidy_name, tidy_city] IS DISTINCT FROM
        lag([tidy_name, tidy_city]) OVER (PARTITION BY customer_id ORDER BY read_timestamp)
)
SELECT customer_id::VARCHAR AS customer_id, row_number() OVER timeline::INT AS version,
    tidy_name AS customer_name, tidy_city AS city, read_timestamp AS valid_from,
    lead(read_timestamp) OVER timeline AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW timeline AS (PARTITION BY customer_id ORDER BY read_timestamp)
