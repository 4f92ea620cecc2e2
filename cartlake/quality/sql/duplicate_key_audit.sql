WITH ranked AS (
    SELECT 'raw_orders' AS table_name, order_id AS key_id, '' AS item_key,
        [*COLUMNS('^[^_]')] AS version,
        rank() OVER (PARTITION BY order_id ORDER BY order_purchase_timestamp DESC) AS place
    FROM raw_orders
    UNION ALL
    SELECT 'raw_customers', customer_id, '', [*COLUMNS('^[^_]')],
        rank() OVER (PARTITION BY customer_id ORDER BY customer_unique_id)
    FROM raw_customers
    UNION ALL
    SELECT 'raw_order_items', order_id, order_item_id, [*COLUMNS('^[^_]')],
        rank() OVER (PARTITION BY order_id, order_item_id ORDER BY shipping_limit_date DESC)
    FROM raw_order_items
)
SELECT table_name, key_id, item_key, count(*) AS row_count,
    count(DISTINCT version) AS version_count,
    count(DISTINCT version) FILTER (place = 1) > 1 AS is_tied
FROM ranked
WHERE key_id IS NOT NULL AND item_key IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
