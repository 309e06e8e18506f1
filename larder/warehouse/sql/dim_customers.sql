SELECT customer_id, customer_name, city, market FROM ${silver_customers} GROUP BY ALL
