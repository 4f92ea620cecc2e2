-- uses: landed_orders, landed_customers, landed_order_items, refresh_holidays
WITH raw_orders AS (FROM landed_orders), raw_customers AS (FROM landed_customers),
    raw_order_items AS (FROM landed_order_items), raw_holidays AS (FROM refresh_holidays)
SELECT split_part(check_name, '.', 1) AS layer, split_part(check_name, '.', 2) AS table_name,
    row_count, IF(layer = 'gold', 2, 1) AS attempt
FROM ((${check_not_empty}) UNION ALL (${check_layer_counts}) UNION ALL (${refresh_gold}))
WHERE check_no <= 4
