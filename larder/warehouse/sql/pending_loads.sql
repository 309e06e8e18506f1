WITH staged AS (
    SELECT staged.file_path, split_part(staged.file_path, '/', 1) AS table_name, file_size,
        count(load_id) AS attempts,
        CASE
            WHEN bool_or(tried.checksum = staged.checksum AND status = 'loaded') THEN 'loaded'
            WHEN bool_or(tried.checksum = staged.checksum AND status = 'failed') THEN 'failed'
            WHEN bool_or(tried.checksum <> staged.checksum AND status = 'loaded') THEN 'changed'
            ELSE 'new'
        END AS state,
        max(loaded_at) FILTER (status = 'loaded') AS last_loaded_at
    FROM staged_files staged
    LEFT JOIN load_log tried ON tried.file_path = staged.file_path
        AND lower(tried.table_name) = split_part(staged.file_path, '/', 1)
    WHERE staged.file_path SIMILAR TO '(?s)(orders|customers|products|pricing)/.*\.parquet'
    GROUP BY staged.file_path, file_size
)
SELECT file_path, table_name, file_size, attempts, state, state <> 'loaded' AS must_load,
    last_loaded_at
FROM staged
