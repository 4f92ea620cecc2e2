SELECT * FROM raw_order_items WHERE order_id || order_item_id IS NOT NULL
