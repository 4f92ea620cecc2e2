-- Every raw customer row, with its cleaned and typed values beside the text.
SELECT *,
    CASE WHEN regexp_full_match(customer_zip_code_prefix, '\s*[+-]?\d+\s*')
        THEN try_cast(customer_zip_code_prefix AS INTEGER) END AS zip_prefix,
    lower(trim(customer_city, E' \t\n\f\r')) AS city,
    upper(trim(customer_state, E' \t\n\f\r')) AS state,
    rank() OVER (
        ORDER BY customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
            _ingestion_source_file, _ingestion_layer
    ) AS preference
FROM raw_customers
