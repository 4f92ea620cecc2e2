-- uses: answered_holidays
SELECT DISTINCT ON (raw_date, raw_name)
    try_cast(raw_date AS DATE) AS holiday_date, trim(raw_name, E' \t\n\f\r') AS holiday_name,
    lower(trim(raw_type, E' \t\n\f\r')) AS holiday_type, request_year
FROM answered_holidays
ORDER BY request_year, raw_type
