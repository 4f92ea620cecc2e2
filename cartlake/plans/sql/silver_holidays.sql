SELECT * REPLACE (
    try_cast(holiday_date AS DATE) AS holiday_date,
    trim(holiday_name, E' \t\n\f\r') AS holiday_name,
    lower(trim(holiday_type, E' \t\n\f\r')) AS holiday_type,
    try_cast(year AS INTEGER) AS year,
    try_cast(_ingestion_timestamp_utc AS TIMESTAMP) AS _ingestion_timestamp_utc
)
FROM (
    SELECT DISTINCT ON (holiday_date, holiday_name) *
    FROM raw_holidays
    WHERE holiday_date IS NOT NULL
    ORDER BY year, holiday_type, _ingestion_source, _ingestion_url, _ingestion_layer,
        _ingestion_timestamp_utc
)
