SELECT DISTINCT item.order_id, order_item_id, item._ingestion_time AS item_loaded_at,
    parent._ingestion_time AS order_loaded_at
FROM raw_order_items item
LEFT JOIN raw_orders parent ON parent.order_id = item.order_id
    AND abs(epoch(parent._ingestion_time - item._ingestion_time)) <= 720 * 3600
WHERE item.order_id IS NOT NULL AND order_item_id IS NOT NULL
