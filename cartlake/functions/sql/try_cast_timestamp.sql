-- uses: typed_orders
SELECT order_id, order_purchase_timestamp, purchased_at FROM typed_orders
