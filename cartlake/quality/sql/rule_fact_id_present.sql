-- uses: fact_orders
SELECT 'fact_id_present' AS rule_name, count(*) AS rows_checked,
    count(*) - count(order_id) AS violations, violations = 0 AS passed
FROM fact_orders
