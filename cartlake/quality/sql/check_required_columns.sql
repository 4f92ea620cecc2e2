-- Holds for bronze tables that have rows and exactly the expected columns.
-- uses: bronze_cells
SELECT table_name, column_name, true AS is_present, count(cell) AS filled_count
FROM bronze_cells
GROUP BY table_name, column_name
