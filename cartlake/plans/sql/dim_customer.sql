-- uses: typed_customers
SELECT DISTINCT ON (customer_id) customer_id, customer_unique_id, zip_prefix, city, state
FROM typed_customers
WHERE customer_id IS NOT NULL
ORDER BY preference
