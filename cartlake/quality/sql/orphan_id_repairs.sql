-- uses: silver_orders, silver_customers, silver_order_items
WITH named AS (
    SELECT 'order_id' AS column_name, order_id AS id FROM silver_order_items
    UNION ALL
    SELECT 'customer_id', customer_id FROM silver_orders
), known AS (
    SELECT 'order_id' AS column_name, order_id AS id FROM silver_orders
    UNION ALL
    SELECT 'customer_id', customer_id FROM silver_customers
), orphans AS (
    SELECT column_name, id AS orphan_id, count(*) AS row_count
    FROM named ANTI JOIN known USING (column_name, id)
    GROUP BY ALL
)
SELECT orphans.column_name, orphan_id, min(id) AS suggested_id, row_count
FROM orphans JOIN known ON known.column_name = orphans.column_name
    AND lower(trim(id, E' \t\n\f\r')) = lower(trim(orphan_id, E' \t\n\f\r'))
GROUP BY ALL
HAVING count(*) = 1
