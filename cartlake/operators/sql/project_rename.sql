-- uses: fact_orders_unique
SELECT order_id, customer_id, status_id, COLUMNS('_at$'), purchase_date_id, days_to_delivery,
    is_delivered, is_late
FROM fact_orders_unique
