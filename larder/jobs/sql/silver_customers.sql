WITH latest AS (
    SELECT *, coalesce(
        tidy_city, (SELECT min(fixed_city) FROM city_fixes WHERE customer_id = shop.customer_id)
    ) AS final_city
    FROM ${tidy_customers} shop
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_id
        ORDER BY read_timestamp DESC, file_name DESC, customer_name DESC NULLS LAST,
            city DESC NULLS LAST, file_size DESC
    )
)
SELECT customer_id::VARCHAR AS customer_id, tidy_name AS customer_name, final_city AS city,
    read_timestamp, file_name, file_size,
    coalesce(tidy_name || '-', '') || coalesce(final_city, 'Unknown') AS customer,
    'India' AS market, 'Sports Bar' AS platform, 'Acquisition' AS channel
FROM latest
