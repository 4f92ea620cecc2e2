-- uses: typed_customers
SELECT DISTINCT ON (customer_id) * EXCLUDE (zip_prefix, city, state, preference)
FROM typed_customers
WHERE customer_id IS NOT NULL
ORDER BY preference, _ingestion_time
