-- uses: normalize_column_names
WITH headers AS (
    SELECT file_name, string_agg(column_name, ',' ORDER BY column_name) AS column_names
    FROM normalize_column_names
    GROUP BY file_name
)
SELECT dataset, column_names, count(*) AS file_count, min(arrived_at) AS first_arrived_at,
    max(arrived_at) AS last_arrived_at
FROM landing_files JOIN headers USING (file_name)
GROUP BY ALL
