-- uses: typed_items
SELECT *, violations = 0 AS passed,
    violations > 0 AND sum(violations) OVER (ORDER BY rule_no) = violations AS stops_run
FROM (
    SELECT 1, 'order_id_present', count(*), count(*) - count(order_id) FROM raw_orders
    UNION ALL
    SELECT 2, 'customer_id_present', count(*), count(*) - count(customer_id) FROM raw_customers
    UNION ALL
    SELECT 3, 'item_amounts_non_negative', count(*),
        count(*) FILTER (least(price_amount, freight_amount) < 0)
    FROM typed_items
    UNION ALL
    SELECT 4, 'holiday_date_present', count(*), count(*) - count(try_cast(holiday_date AS DATE))
    FROM raw_holidays
) AS outcomes (rule_no, rule_name, rows_checked, violations)
