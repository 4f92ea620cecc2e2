-- uses: fact_orders
SELECT 'fact_total_non_negative' AS rule_name, count(*) AS rows_checked,
    count(*) FILTER (total_value < 0) AS violations, violations = 0 AS passed
FROM fact_orders
