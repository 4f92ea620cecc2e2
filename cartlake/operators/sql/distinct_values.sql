-- uses: typed_orders
SELECT DISTINCT order_status, status AS status_id FROM typed_orders
