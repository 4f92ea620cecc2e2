-- uses: typed_orders
SELECT order_id, delivered_at::DATE - purchased_at::DATE AS days_to_delivery FROM typed_orders
