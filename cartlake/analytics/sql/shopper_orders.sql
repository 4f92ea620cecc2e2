-- uses: fact_orders_unique, dim_customer
SELECT customer_unique_id, purchase_date_id, total_value
FROM fact_orders_unique JOIN dim_customer USING (customer_id)
WHERE customer_unique_id IS NOT NULL AND purchase_date_id IS NOT NULL
