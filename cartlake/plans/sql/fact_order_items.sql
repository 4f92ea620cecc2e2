-- uses: silver_orders, silver_customers, silver_order_items
SELECT order_id, order_item_id, product_id, seller_id, price, freight_value,
    coalesce(price, 0) + coalesce(freight_value, 0) AS total_value,
    order_purchase_timestamp::DATE AS purchase_date_id, order_status AS status_id,
    customer_unique_id, customer_state,
    (order_delivered_carrier_date > shipping_limit_date) IS TRUE AS shipped_late
FROM silver_order_items
JOIN silver_orders USING (order_id)
LEFT JOIN silver_customers USING (customer_id)
