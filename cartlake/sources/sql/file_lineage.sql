-- uses: landed_order_items
SELECT * FROM landed_order_items
