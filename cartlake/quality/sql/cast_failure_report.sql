-- uses: bronze_cells
WITH judged AS (
    SELECT table_name, column_name, cell, count(*) AS n,
        CASE
            WHEN column_name IN ('price', 'freight_value') THEN try_cast(cell AS DOUBLE) IS NOT NULL
            WHEN column_name IN ('customer_zip_code_prefix', 'order_item_id', 'year') THEN
                try_cast(cell AS INTEGER) IS NOT NULL AND regexp_full_match(cell, '\s*[+-]?\d+\s*')
            ELSE try_cast(trim(cell) AS TIMESTAMP) IS NOT NULL
        END AS readable
    FROM bronze_cells
    WHERE column_name IN ('price', 'freight_value', 'customer_zip_code_prefix', 'order_item_id')
        OR regexp_matches(column_name, '^year$|_timestamp|_at$|_date$')
    GROUP BY table_name, column_name, cell
)
SELECT table_name, column_name,
    sum(IF(cell IS NULL, n, 0))::BIGINT AS null_count,
    sum(IF(readable, n, 0))::BIGINT AS readable_count,
    sum(n)::BIGINT - null_count - readable_count AS unreadable_count,
    any_value(cell ORDER BY n DESC, cell) FILTER (NOT readable) AS top_unreadable
FROM judged
GROUP BY table_name, column_name
