SELECT * FROM raw_orders ORDER BY _ingestion_time, _ingestion_source_file, COLUMNS(*) LIMIT 2000
