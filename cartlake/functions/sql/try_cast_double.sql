-- uses: typed_items
SELECT order_id, price, price_amount FROM typed_items
