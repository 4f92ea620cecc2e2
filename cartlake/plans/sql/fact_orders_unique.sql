-- uses: silver_orders, silver_customers, silver_order_items, silver_holidays
SELECT order_id, customer_id, order_purchase_timestamp::DATE AS purchase_date_id,
    order_status AS status_id, customer_state, customer_city,
    count(item.order_id) AS item_count,
    coalesce(sum(item.price), 0) AS goods_value,
    coalesce(sum(item.freight_value), 0) AS freight_value,
    coalesce(sum(item.price), 0) + coalesce(sum(item.freight_value), 0) AS total_value,
    order_purchase_timestamp AS purchased_at, order_approved_at AS approved_at,
    order_delivered_carrier_date AS shipped_at, order_delivered_customer_date AS delivered_at,
    order_estimated_delivery_date AS estimated_delivery_at,
    (order_delivered_customer_date::DATE - order_purchase_timestamp::DATE)::BIGINT
        AS days_to_delivery,
    (order_status = 'delivered') IS TRUE AS is_delivered,
    (order_delivered_customer_date > order_estimated_delivery_date) IS TRUE AS is_late,
    holiday_date IS NOT NULL AS purchased_on_holiday
FROM silver_orders
LEFT JOIN silver_customers USING (customer_id)
LEFT JOIN silver_order_items item USING (order_id)
LEFT JOIN (SELECT DISTINCT holiday_date FROM silver_holidays)
    ON holiday_date = order_purchase_timestamp::DATE
GROUP BY ALL
