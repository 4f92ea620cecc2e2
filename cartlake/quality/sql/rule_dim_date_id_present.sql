-- uses: dim_date
SELECT 'dim_date_id_present' AS rule_name, count(*) AS rows_checked,
    count(*) - count(date_id) AS violations, violations = 0 AS passed
FROM dim_date
