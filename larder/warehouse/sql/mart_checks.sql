WITH summed AS (
    SELECT table_name, column_name, check_name, severity,
        if(check_name = 'unique', count(row_count), coalesce(sum(row_count), 0))::BIGINT AS failures
    FROM ${declared_checks} NATURAL LEFT JOIN ${mart_check_failures}
    GROUP BY table_name, column_name, check_name, severity
)
SELECT *, if(failures = 0, 'pass', severity) AS status FROM summed
