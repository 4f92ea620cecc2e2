-- uses: fact_orders_unique, fact_at_cutoff
WITH old_cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM fact_at_cutoff)
    UNPIVOT INCLUDE NULLS (old_cell FOR column_name IN (* EXCLUDE (order_id)))
), new_cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM fact_orders_unique)
    UNPIVOT INCLUDE NULLS (new_cell FOR column_name IN (* EXCLUDE (order_id)))
)
SELECT column_name, count(*) AS compared_rows,
    count(new_cell) FILTER (old_cell IS NULL) AS filled_count,
    count(old_cell) FILTER (new_cell IS NULL) AS emptied_count,
    count(*) FILTER (
        IF(
            column_name LIKE '%_value',
            abs(try_cast(new_cell AS DOUBLE) - try_cast(old_cell AS DOUBLE)) >= 0.005,
            new_cell != old_cell
        )
    ) AS changed_count
FROM old_cells JOIN new_cells USING (order_id, column_name)
GROUP BY column_name
