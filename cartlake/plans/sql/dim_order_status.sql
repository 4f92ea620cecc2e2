-- uses: silver_orders, status_labels
SELECT DISTINCT order_status AS status_id, coalesce(label, 'Outro') AS status_label
FROM silver_orders LEFT JOIN status_labels ON status = order_status
WHERE order_status IS NOT NULL
