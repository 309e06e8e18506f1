WITH csv_files AS (FROM price_files WHERE file_name LIKE '%.csv')
SELECT fields[1] AS product_id, fields[2] AS month, fields[3] AS gross_price, file_name, file_size
FROM ${csv_records}
