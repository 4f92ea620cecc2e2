-- uses: silver_orders, silver_customers, silver_order_items
SELECT 'items_without_order' AS issue, order_id AS record_id, count(*) AS row_count
FROM silver_order_items ANTI JOIN silver_orders USING (order_id)
GROUP BY order_id
UNION ALL
SELECT 'order_without_items', order_id, 1
FROM silver_orders ANTI JOIN silver_order_items USING (order_id)
UNION ALL
SELECT 'order_without_customer', order_id, 1
FROM silver_orders ANTI JOIN silver_customers USING (customer_id)
UNION ALL
SELECT 'customer_without_orders', customer_id, 1
FROM silver_customers ANTI JOIN silver_orders USING (customer_id)
