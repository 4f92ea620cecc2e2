-- uses: landed_fields
SELECT *, column_name != '' AND count(*) OVER (PARTITION BY file_name, column_name) = 1 AS is_usable
FROM (
    SELECT file_name, column_no, cell AS raw_name,
        trim(regexp_replace(lower(cell), '[^a-z0-9]+', '_', 'g'), '_') AS column_name
    FROM landed_fields
    WHERE record_no = 0
)
