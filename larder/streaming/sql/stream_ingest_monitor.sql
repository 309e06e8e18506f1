WITH windowed AS (
    SELECT *, date_trunc('day', read_timestamp) - to_days(unnest(range(7))) AS window_start
    FROM ${parsed_orders}
)
SELECT window_start, window_start + INTERVAL 7 DAY AS window_end, count(*) AS row_count,
    count(*) FILTER (order_qty IS NULL) AS dropped_rows,
    count(reason) FILTER (order_qty > 0) AS invalid_rows,
    (dropped_rows + invalid_rows) / row_count AS reject_share
FROM windowed
GROUP BY window_start
