-- uses: landed_orders, landed_customers, landed_order_items, refresh_holidays
WITH raw_orders AS (FROM landed_orders), raw_customers AS (FROM landed_customers),
    raw_order_items AS (FROM landed_order_items), raw_holidays AS (FROM refresh_holidays)
SELECT * FROM (${fact_orders})
