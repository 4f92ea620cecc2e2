-- uses: typed_customers
WITH per_load AS (
    SELECT DISTINCT ON (customer_id, _ingestion_time) *, (zip_prefix, city, state) AS address
    FROM typed_customers
    WHERE customer_id IS NOT NULL
    ORDER BY preference
), moves AS (
    SELECT * FROM per_load
    QUALIFY address IS DISTINCT FROM
        lag(address) OVER (PARTITION BY customer_id ORDER BY _ingestion_time)
)
SELECT customer_id, row_number() OVER by_load::INTEGER AS version_no, zip_prefix, city, state,
    _ingestion_time AS valid_from, lead(_ingestion_time) OVER by_load AS valid_to,
    valid_to IS NULL AS is_current
FROM moves
WINDOW by_load AS (PARTITION BY customer_id ORDER BY _ingestion_time)
