-- The order fact as it would be without the loads of June 2018.
WITH raw_orders AS (FROM raw_orders WHERE strftime(_ingestion_time, '%Y-%m') != '2018-06'),
    raw_customers AS (FROM raw_customers WHERE strftime(_ingestion_time, '%Y-%m') != '2018-06'),
    raw_order_items AS (FROM raw_order_items WHERE strftime(_ingestion_time, '%Y-%m') != '2018-06')
SELECT * FROM (${fact_orders_unique})
