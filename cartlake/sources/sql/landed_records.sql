-- The data records of the accepted files, each as a map from column name to text.
-- uses: landed_fields, normalize_column_names
SELECT file_name, dataset, record_no,
    map(list(column_name), list(IF(cell IN (
        -- The values that stand for a missing value.
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ), NULL, cell))) AS cells
FROM landed_fields JOIN normalize_column_names USING (file_name, column_no)
WHERE record_no > 0
    AND file_name NOT IN (SELECT file_name FROM normalize_column_names WHERE NOT is_usable)
GROUP BY ALL
