-- uses: dim_customer, dim_date, dim_order_status, fact_orders, quality_gate
SELECT *, row_count > 0 AS passed
FROM (
    SELECT 1, 'gold.dim_customer', count(*) FROM dim_customer
    UNION ALL SELECT 2, 'gold.dim_date', count(*) FROM dim_date
    UNION ALL SELECT 3, 'gold.dim_order_status', count(*) FROM dim_order_status
    UNION ALL SELECT 4, 'gold.fact_orders', count(*) FROM fact_orders
) AS counts (check_no, check_name, row_count)
UNION ALL
SELECT rule_no, rule_name, violations, passed FROM quality_gate WHERE rule_no > 4
