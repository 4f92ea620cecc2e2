-- uses: fact_orders, dim_customer, dim_date, dim_order_status
WITH referred AS (
    SELECT 'dim_customer' AS dimension, customer_id AS id FROM fact_orders
    UNION ALL
    SELECT 'dim_date', purchase_date_id::VARCHAR FROM fact_orders
    UNION ALL
    SELECT 'dim_order_status', status_id FROM fact_orders
), offered AS (
    SELECT 'dim_customer' AS dimension, customer_id AS id FROM dim_customer
    UNION ALL
    SELECT 'dim_date', date_id::VARCHAR FROM dim_date
    UNION ALL
    SELECT 'dim_order_status', status_id FROM dim_order_status
), unused AS (
    SELECT dimension, count(DISTINCT id) AS unused_keys
    FROM offered ANTI JOIN referred USING (dimension, id)
    GROUP BY dimension
)
SELECT dimension, count(*) AS fact_rows, count(*) FILTER (id IS NULL) AS null_key_rows,
    count(id) FILTER (copies IS NULL) AS unmatched_rows,
    count(*) FILTER (copies > 1) AS multiplied_rows, coalesce(max(unused_keys), 0) AS unused_keys
FROM referred
LEFT JOIN (SELECT *, count(*) AS copies FROM offered GROUP BY ALL) USING (dimension, id)
LEFT JOIN unused USING (dimension)
GROUP BY dimension
