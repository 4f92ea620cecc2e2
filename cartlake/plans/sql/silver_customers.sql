-- uses: typed_customers
SELECT DISTINCT ON (customer_id)
    customer_id, customer_unique_id, zip_prefix AS customer_zip_code_prefix, city AS customer_city,
    state AS customer_state, _ingestion_source_file, _ingestion_layer
FROM typed_customers
WHERE customer_id IS NOT NULL
ORDER BY preference
