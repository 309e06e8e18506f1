SELECT customer_id, customer_name, city, store_format, read_timestamp, file_name, file_size
FROM (FROM raw_customers UNION ALL BY NAME FROM customer_updates)
