-- uses: silver_customers
SELECT 'customer_id_present' AS rule_name, count(*) AS rows_checked,
    count(*) - count(customer_id) AS violations, violations = 0 AS passed
FROM silver_customers
