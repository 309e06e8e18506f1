WITH seen AS (
    SELECT read_timestamp::DATE AS day, count(DISTINCT file_name) AS files, count(*) AS rows_read
    FROM raw_orders
    GROUP BY day
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM seen
), days AS (
    SELECT day, ifnull(files, 0) AS file_count, ifnull(rows_read, 0) AS row_count,
        avg(row_count) OVER (
            PARTITION BY dayofweek(day) ORDER BY day ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING
        ) AS usual_rows
    FROM calendar LEFT JOIN seen USING (day)
)
SELECT *,
    CASE
        WHEN row_count = 0 THEN 'missing'
        WHEN row_count > 2 * usual_rows THEN 'high'
        WHEN row_count < usual_rows / 2 THEN 'low'
        ELSE 'usual'
    END AS volume
FROM days
