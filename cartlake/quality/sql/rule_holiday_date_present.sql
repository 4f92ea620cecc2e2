-- uses: silver_holidays
SELECT 'holiday_date_present' AS rule_name, count(*) AS rows_checked,
    count(*) - count(holiday_date) AS violations, violations = 0 AS passed
FROM silver_holidays
