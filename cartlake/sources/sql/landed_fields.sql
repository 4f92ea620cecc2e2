-- Every field of every record of every landed file. The header is record 0.
WITH split_files AS (
    SELECT file_name, dataset,
        regexp_extract_all(ltrim(content, chr(65279)), '(?:[^"\r\n]|"[^"]*")+') AS lines
    FROM landing_files
), split_records AS (
    SELECT file_name, dataset, generate_subscripts(lines, 1) - 1 AS record_no,
        regexp_extract_all(',' || unnest(lines), ',((?:[^",]|"[^"]*")*)', 1) AS cells
    FROM split_files
), quoted AS (
    SELECT file_name, dataset, record_no, generate_subscripts(cells, 1)::INTEGER AS column_no,
        unnest(cells) AS cell
    FROM split_records
)
SELECT * REPLACE (IF(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell) AS cell) FROM quoted
