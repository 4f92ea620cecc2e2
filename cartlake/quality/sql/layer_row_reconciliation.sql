WITH keyed AS (
    SELECT 'raw_orders' AS table_name, order_id IS NOT NULL AS has_key, [order_id] AS row_key,
        [*COLUMNS('^[^_]')] AS version
    FROM raw_orders
    UNION ALL
    SELECT 'raw_customers', customer_id IS NOT NULL, [customer_id], [*COLUMNS('^[^_]')]
    FROM raw_customers
    UNION ALL
    SELECT 'raw_order_items', order_id || order_item_id IS NOT NULL, [order_id, order_item_id],
        [*COLUMNS('^[^_]')]
    FROM raw_order_items
    UNION ALL
    SELECT 'raw_holidays', holiday_date IS NOT NULL, [holiday_date, holiday_name],
        [*COLUMNS('^[^_]')]
    FROM raw_holidays
), counted AS (
    SELECT table_name, count(*) AS raw_rows, count(*) FILTER (has_key) AS keyed_rows,
        count(DISTINCT version) FILTER (has_key) AS versions,
        count(DISTINCT row_key) FILTER (has_key) AS silver_rows
    FROM keyed
    GROUP BY table_name
)
SELECT table_name, raw_rows, raw_rows - keyed_rows AS null_key_rows,
    keyed_rows - versions AS repeated_rows, versions - silver_rows AS superseded_rows, silver_rows
FROM counted
