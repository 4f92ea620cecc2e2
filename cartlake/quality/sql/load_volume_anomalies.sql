WITH loaded AS (
    SELECT 'raw_orders' AS table_name, _ingestion_time::DATE AS load_date FROM raw_orders
    UNION ALL
    SELECT 'raw_customers', _ingestion_time::DATE FROM raw_customers
    UNION ALL
    SELECT 'raw_order_items', _ingestion_time::DATE FROM raw_order_items
), calendar AS (
    SELECT table_name,
        unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE AS load_date
    FROM loaded
    GROUP BY table_name
), volumes AS (
    SELECT table_name, load_date, count(loaded.load_date) AS row_count
    FROM calendar LEFT JOIN loaded USING (table_name, load_date)
    GROUP BY ALL
), compared AS (
    SELECT *, (
        SELECT IF(count(*) = 4, median(row_count), NULL)
        FROM volumes earlier
        WHERE earlier.table_name = today.table_name
            AND today.load_date - earlier.load_date IN (7, 14, 21, 28)
    ) AS usual_rows
    FROM volumes today
)
SELECT *,
    CASE
        WHEN usual_rows IS NULL THEN 'unknown'
        WHEN abs(row_count - usual_rows) <= 3 * sqrt(greatest(usual_rows, 1)) THEN 'ok'
        WHEN row_count < usual_rows / 2 THEN 'low'
        WHEN row_count > usual_rows * 2 THEN 'high'
        ELSE 'ok'
    END AS verdict
FROM compared
