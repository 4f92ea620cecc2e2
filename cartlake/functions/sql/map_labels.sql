-- uses: typed_orders, status_labels
SELECT order_id, status AS order_status, coalesce(label, 'Outro') AS status_label
FROM typed_orders LEFT JOIN status_labels USING (status)
