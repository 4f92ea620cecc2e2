-- uses: answered_holidays
SELECT raw_date AS holiday_date, raw_name AS holiday_name, raw_type AS holiday_type,
    request_year::VARCHAR AS year, 'holiday_api' AS _ingestion_source, url AS _ingestion_url,
    'bronze' AS _ingestion_layer, '2019-01-01T00:00:00+00:00' AS _ingestion_timestamp_utc
FROM answered_holidays
