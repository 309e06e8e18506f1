WITH lines AS (
    SELECT order_placement_date, min(read_timestamp)::DATE - order_placement_date AS delay,
        max(read_timestamp)::DATE - order_placement_date AS settle,
        count(DISTINCT read_timestamp) AS runs
    FROM ${parsed_orders}
    WHERE order_qty > 0 AND reason IS NULL
    GROUP BY order_id, order_placement_date, product_id
)
SELECT date_trunc('month', order_placement_date)::DATE AS order_month, count(*) AS line_count,
    count(*) FILTER (delay > 1) AS late_lines, count(*) FILTER (delay > 7) AS very_late_lines,
    max(delay)::INT AS max_delay_days, count(*) FILTER (runs > 1) AS resent_lines,
    max(settle)::INT AS max_settle_days
FROM lines
GROUP BY ALL
