-- uses: silver_orders, silver_customers
SELECT customer_id, order_id, customer_unique_id, customer_state, customer_city
FROM silver_orders LEFT JOIN silver_customers USING (customer_id)
