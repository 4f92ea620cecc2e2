-- uses: typed_orders
SELECT order_id, order_estimated_delivery_date, estimated_at::DATE AS estimated_date
FROM typed_orders
