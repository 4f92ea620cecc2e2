-- uses: typed_orders
SELECT order_id, (status = 'delivered') IS TRUE AS is_delivered,
    (delivered_at > estimated_at) IS TRUE AS is_late
FROM typed_orders
