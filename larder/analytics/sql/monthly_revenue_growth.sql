WITH monthly AS (
    SELECT ifnull(division, 'Unassigned') AS division,
        date_trunc('month', order_placement_date)::DATE AS month,
        coalesce(sum(revenue), 0) AS revenue
    FROM ${mart_fact_orders} LEFT JOIN ${dim_products} USING (product_id)
    GROUP BY ALL
)
SELECT own.division, own.month, own.revenue,
    sum(other.revenue) FILTER (year(other.month) = year(own.month)) AS year_to_date,
    own.revenue / nullif(sum(other.revenue) FILTER (other.month = own.month - INTERVAL 1 MONTH), 0)
        AS month_ratio,
    own.revenue / nullif(sum(other.revenue) FILTER (other.month = own.month - INTERVAL 1 YEAR), 0)
        AS year_ratio
FROM monthly own JOIN monthly other ON other.division = own.division AND other.month <= own.month
GROUP BY own.division, own.month, own.revenue
