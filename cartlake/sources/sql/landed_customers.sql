-- uses: landed_records
SELECT
    cells['customer_id'] AS customer_id,
    cells['customer_unique_id'] AS customer_unique_id,
    cells['customer_zip_code_prefix'] AS customer_zip_code_prefix,
    cells['customer_city'] AS customer_city,
    cells['customer_state'] AS customer_state,
    file_name AS _ingestion_source_file,
    'bronze' AS _ingestion_layer
FROM landed_records
WHERE dataset = 'customers'
