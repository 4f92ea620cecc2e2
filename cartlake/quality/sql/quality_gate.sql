-- uses: rule_order_id_present, rule_customer_id_present, rule_item_amounts_non_negative
-- uses: rule_holiday_date_present, rule_fact_id_present, rule_fact_total_non_negative
-- uses: rule_dim_customer_id_present, rule_dim_date_id_present
SELECT *, violations > 0 AND sum(violations) OVER (ORDER BY rule_no) = violations AS stops_run
FROM (
    SELECT 1 AS rule_no, * FROM rule_order_id_present
    UNION ALL SELECT 2, * FROM rule_customer_id_present
    UNION ALL SELECT 3, * FROM rule_item_amounts_non_negative
    UNION ALL SELECT 4, * FROM rule_holiday_date_present
    UNION ALL SELECT 5, * FROM rule_fact_id_present
    UNION ALL SELECT 6, * FROM rule_fact_total_non_negative
    UNION ALL SELECT 7, * FROM rule_dim_customer_id_present
    UNION ALL SELECT 8, * FROM rule_dim_date_id_present
)
