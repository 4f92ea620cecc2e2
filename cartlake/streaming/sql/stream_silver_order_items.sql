-- uses: silver_order_items
SELECT * FROM silver_order_items
