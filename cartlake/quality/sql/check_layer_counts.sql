-- uses: silver_orders, silver_customers, silver_order_items, silver_holidays
SELECT *, row_count > 0 AS passed
FROM (
    SELECT 1, 'silver.orders', count(*) FROM silver_orders
    UNION ALL SELECT 2, 'silver.customers', count(*) FROM silver_customers
    UNION ALL SELECT 3, 'silver.order_items', count(*) FROM silver_order_items
    UNION ALL SELECT 4, 'silver.holidays', count(*) FROM silver_holidays
) AS counts (check_no, check_name, row_count)
