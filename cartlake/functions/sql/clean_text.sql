-- uses: typed_customers
SELECT customer_id, trim(customer_city, E' \t\n\f\r') AS trimmed_city, city, state
FROM typed_customers
