-- uses: landed_fields
SELECT file_name, dataset, first(file_name) OVER copies AS original_file,
    date_diff('microsecond', first(arrived_at) OVER copies, arrived_at) / 3.6e9 AS hours_later
FROM landing_files
WHERE file_name IN (SELECT file_name FROM landed_fields WHERE record_no > 0)
WINDOW copies AS (PARTITION BY dataset, content ORDER BY arrived_at, file_name)
QUALIFY file_name != original_file
