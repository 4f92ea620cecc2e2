-- uses: silver_order_items
SELECT COLUMNS('^[^_]') FROM silver_order_items WHERE least(price, freight_value) < 0
