-- uses: landed_orders
SELECT COLUMNS('^[^_]') FROM landed_orders
