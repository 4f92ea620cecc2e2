-- uses: answered_holidays
SELECT request_year, element_no::INTEGER AS element_no, raw_date AS holiday_date,
    raw_name AS holiday_name, raw_type AS holiday_type
FROM answered_holidays
