SELECT customer_id, if(customer_id IS NULL, 'null_key', 'repeated_key') AS problem,
    count(*) AS row_count, count(DISTINCT [city, store_format]) AS version_count,
    coalesce(customer_id IN (SELECT customer_id FROM raw_customers), false) AS in_target
FROM customer_updates
GROUP BY customer_id
HAVING customer_id IS NULL OR count(*) > 1
