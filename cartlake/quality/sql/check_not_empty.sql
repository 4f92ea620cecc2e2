SELECT *, row_count > 0 AS passed
FROM (
    SELECT 1, 'bronze.orders', count(*) FROM raw_orders
    UNION ALL SELECT 2, 'bronze.customers', count(*) FROM raw_customers
    UNION ALL SELECT 3, 'bronze.order_items', count(*) FROM raw_order_items
    UNION ALL SELECT 4, 'bronze.holidays', count(*) FROM raw_holidays
) AS counts (check_no, check_name, row_count)
