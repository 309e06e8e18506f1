SELECT order_id, order_placement_date, fact.product_id, order_qty, price_date, gross_price,
    order_qty * gross_price AS revenue, fact.revenue AS yearly_revenue
FROM ${mart_fact_orders} fact
ASOF LEFT JOIN ${list_prices} listed
    ON listed.product_id = fact.product_id AND order_placement_date >= price_date
