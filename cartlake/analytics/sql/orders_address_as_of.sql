-- uses: silver_orders, customer_address_history
SELECT order_id, bought.customer_id, order_purchase_timestamp AS purchased_at, version_no, city,
    state
FROM silver_orders bought
LEFT JOIN customer_address_history known ON known.customer_id = bought.customer_id
    AND order_purchase_timestamp >= IF(version_no = 1, '-infinity', valid_from)
    AND order_purchase_timestamp < coalesce(valid_to, 'infinity')
