-- uses: typed_items
SELECT order_id, item_no AS order_item_id, product_id, seller_id, ship_by AS shipping_limit_date,
    price_amount AS price, freight_amount AS freight_value, _ingestion_source_file, _ingestion_layer
FROM (SELECT DISTINCT ON (order_id, order_item_id) * FROM typed_items ORDER BY preference) winner
WHERE winner.order_id IS NOT NULL AND winner.order_item_id IS NOT NULL
