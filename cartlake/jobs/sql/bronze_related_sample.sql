-- uses: landed_records
WITH ids AS (
    SELECT dataset, file_name, record_no,
        IF(dataset = 'customers', NULL, cells['order_id']) AS order_id,
        IF(dataset = 'order_items', NULL, cells['customer_id']) AS customer_id
    FROM landed_records
), first_orders AS (
    SELECT * FROM ids WHERE dataset = 'orders' ORDER BY file_name, record_no LIMIT 2000
)
SELECT * FROM first_orders
UNION ALL
SELECT * FROM ids SEMI JOIN first_orders USING (customer_id) WHERE dataset = 'customers'
UNION ALL
SELECT * FROM ids SEMI JOIN first_orders USING (order_id) WHERE dataset = 'order_items'
