-- uses: bronze_cells
SELECT table_name, column_name, sum(n)::BIGINT AS row_count,
    sum(IF(cell IS NULL, n, 0))::BIGINT AS null_count, count(cell) AS distinct_count,
    max(length(cell)) AS max_length, any_value(cell ORDER BY n DESC, cell) AS top_value,
    max(IF(cell IS NULL, 0, n)) AS top_count
FROM (SELECT *, count(*) AS n FROM bronze_cells WHERE column_name[1] != '_' GROUP BY ALL)
GROUP BY table_name, column_name
