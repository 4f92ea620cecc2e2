-- uses: fact_order_items, fact_orders_unique
SELECT seller_id, count(*) AS units, count(DISTINCT order_id) AS order_count,
    count(DISTINCT product_id) AS product_count,
    count(DISTINCT customer_unique_id) AS shopper_count, coalesce(sum(price), 0) AS goods_value,
    coalesce(sum(freight_value), 0) AS freight_value,
    avg(shipped_late::INTEGER) AS late_shipping_rate,
    count(DISTINCT IF(is_late, order_id, NULL)) AS late_orders,
    count(DISTINCT IF(status_id = 'canceled', order_id, NULL)) AS canceled_orders
FROM fact_order_items JOIN (SELECT order_id, is_late FROM fact_orders_unique) USING (order_id)
WHERE seller_id IS NOT NULL
GROUP BY seller_id
