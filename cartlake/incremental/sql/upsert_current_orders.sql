-- uses: typed_orders
SELECT DISTINCT ON (order_id)
    order_id, customer_id, status AS order_status, purchased_at AS order_purchase_timestamp,
    approved_at AS order_approved_at, shipped_at AS order_delivered_carrier_date,
    delivered_at AS order_delivered_customer_date, estimated_at AS order_estimated_delivery_date,
    min(_ingestion_time) OVER (PARTITION BY order_id) AS first_loaded_at,
    _ingestion_time AS last_loaded_at
FROM typed_orders
WHERE order_id IS NOT NULL
ORDER BY _ingestion_time DESC, preference
