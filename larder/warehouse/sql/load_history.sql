SELECT load_id, file_path, loaded_at, status, row_count, forced, first_error,
    loaded_at >= latest - INTERVAL 3 HOUR AS within_3_hours
FROM (SELECT *, max(loaded_at) OVER () AS latest FROM load_log)
WHERE lower(table_name) = 'orders' AND loaded_at >= latest - INTERVAL 6 HOUR
