-- uses: typed_items
SELECT DISTINCT ON (order_id, order_item_id)
    * EXCLUDE (item_no, ship_by, price_amount, freight_amount, preference)
FROM typed_items
WHERE order_id || order_item_id IS NOT NULL
ORDER BY preference, _ingestion_time
