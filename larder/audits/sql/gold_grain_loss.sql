WITH silver AS (
    SELECT date_trunc('month', order_placement_date)::DATE AS month,
        count(*) AS line_count, sum(order_qty) AS units
    FROM ${silver_orders}
    GROUP BY month
), gold AS (
    SELECT date_trunc('month', order_placement_date)::DATE AS month,
        count(*) AS gold_lines, sum(order_qty) AS gold_units
    FROM ${gold_fact_orders}
    GROUP BY month
)
SELECT month, line_count, gold_lines, units, gold_units, 1 - gold_units / units AS lost_share
FROM silver JOIN gold USING (month)
