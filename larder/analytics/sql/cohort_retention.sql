WITH lines AS (
    SELECT customer_id, date_trunc('month', order_placement_date)::DATE AS month,
        min(month) OVER (PARTITION BY customer_id) AS cohort_month,
        date_diff('month', cohort_month, month) AS months_since, max(month) OVER () AS last_month
    FROM ${silver_orders}
), calendar AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size,
        unnest(range(date_diff('month', cohort_month, last_month) + 1)) AS months_since
    FROM lines
    GROUP BY cohort_month, last_month
)
SELECT cohort_month, months_since::INT AS months_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention
FROM calendar LEFT JOIN lines USING (cohort_month, months_since)
GROUP BY cohort_month, months_since, cohort_size
