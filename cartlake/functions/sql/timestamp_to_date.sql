-- uses: typed_orders
SELECT order_id, purchased_at::DATE AS purchase_date FROM typed_orders
