-- uses: silver_order_items
SELECT 'item_amounts_non_negative' AS rule_name, count(*) AS rows_checked,
    count(*) FILTER (least(price, freight_value) < 0) AS violations, violations = 0 AS passed
FROM silver_order_items
