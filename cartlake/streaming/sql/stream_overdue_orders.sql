-- uses: typed_orders
SELECT order_id,
    any_value(estimated_at ORDER BY _ingestion_time, estimated_at) + INTERVAL 24 HOUR AS deadline
FROM typed_orders
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING deadline < least(
    (SELECT max(_ingestion_time) FROM raw_orders),
    min(_ingestion_time)
        FILTER (delivered_at IS NOT NULL OR status IN ('delivered', 'canceled', 'unavailable'))
)
