-- uses: landed_records
SELECT
    cells['order_id'] AS order_id,
    cells['order_item_id'] AS order_item_id,
    cells['product_id'] AS product_id,
    cells['seller_id'] AS seller_id,
    cells['shipping_limit_date'] AS shipping_limit_date,
    cells['price'] AS price,
    cells['freight_value'] AS freight_value,
    file_name AS _ingestion_source_file,
    'bronze' AS _ingestion_layer
FROM landed_records
WHERE dataset = 'order_items'
