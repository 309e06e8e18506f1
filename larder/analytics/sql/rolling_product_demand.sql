WITH daily AS (
    SELECT product_id, order_placement_date, sum(order_qty) AS units
    FROM ${silver_orders}
    GROUP BY ALL
)
SELECT *, sum(units) OVER (calendar RANGE INTERVAL 6 DAY PRECEDING) AS units_7d,
    sum(units) OVER (calendar RANGE INTERVAL 27 DAY PRECEDING) AS units_28d,
    count(*) OVER (calendar RANGE INTERVAL 27 DAY PRECEDING) AS active_days_28d
FROM daily
WINDOW calendar AS (PARTITION BY product_id ORDER BY order_placement_date)
