-- The order fact as it was before the loads of July 2018.
WITH raw_orders AS (FROM raw_orders WHERE _ingestion_time < '2018-07-01'),
    raw_customers AS (FROM raw_customers WHERE _ingestion_time < '2018-07-01'),
    raw_order_items AS (FROM raw_order_items WHERE _ingestion_time < '2018-07-01')
SELECT * FROM (${fact_orders_unique})
