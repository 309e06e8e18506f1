WITH lines AS (SELECT *, year(order_placement_date)::VARCHAR AS year FROM ${silver_orders})
SELECT format('{}-{}', order_id, product_id) AS order_line_id, order_id, order_placement_date,
    customer_id, product_id, order_qty, price_inr, order_qty * price_inr AS revenue
FROM lines LEFT JOIN ${yearly_prices} USING (product_id, year)
