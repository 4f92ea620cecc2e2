-- Every raw order row, with its cleaned and typed values beside the text.
SELECT *,
    lower(trim(order_status, E' \t\n\f\r')) AS status,
    try_cast(trim(order_purchase_timestamp) AS TIMESTAMP) AS purchased_at,
    try_cast(trim(order_approved_at) AS TIMESTAMP) AS approved_at,
    try_cast(trim(order_delivered_carrier_date) AS TIMESTAMP) AS shipped_at,
    try_cast(trim(order_delivered_customer_date) AS TIMESTAMP) AS delivered_at,
    try_cast(trim(order_estimated_delivery_date) AS TIMESTAMP) AS estimated_at,
    rank() OVER (
        ORDER BY order_purchase_timestamp DESC NULLS LAST, customer_id, order_status,
            order_approved_at, order_delivered_carrier_date, order_delivered_customer_date,
            order_estimated_delivery_date, _ingestion_source_file, _ingestion_layer
    ) AS preference
FROM raw_orders
