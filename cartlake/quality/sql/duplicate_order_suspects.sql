-- uses: silver_orders, silver_order_items
WITH baskets AS (
    SELECT order_id, list_sort(list(product_id)) AS basket
    FROM silver_order_items
    WHERE product_id IS NOT NULL
    GROUP BY order_id
)
SELECT order_id, lag(order_id) OVER alike AS previous_order_id, customer_id,
    epoch(order_purchase_timestamp - lag(order_purchase_timestamp) OVER alike) AS seconds_apart
FROM silver_orders JOIN baskets USING (order_id)
WHERE customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
WINDOW alike AS (PARTITION BY customer_id, basket ORDER BY order_purchase_timestamp, order_id)
QUALIFY seconds_apart <= 600
