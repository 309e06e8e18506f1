SELECT count(*) AS total_orders, count(price_inr) AS orders_with_price,
    (2000 * orders_with_price + total_orders) // nullif(2 * total_orders, 0) / 10 AS match_rate_pct
FROM ${mart_fact_orders}
