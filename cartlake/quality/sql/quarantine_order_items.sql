-- uses: typed_items
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value,
    _ingestion_source_file,
    concat_ws(',',
        CASE WHEN order_id || order_item_id IS NULL THEN 'null_key' END,
        CASE WHEN order_item_id IS NOT NULL AND item_no IS NULL THEN 'bad_item_id' END,
        CASE WHEN shipping_limit_date IS NOT NULL AND ship_by IS NULL THEN 'bad_time' END,
        CASE WHEN price IS NOT NULL AND price_amount IS NULL
            OR freight_value IS NOT NULL AND freight_amount IS NULL THEN 'bad_amount' END,
        CASE WHEN least(price_amount, freight_amount) < 0 THEN 'negative_amount' END
    ) AS reasons
FROM typed_items
WHERE reasons != ''
