-- Every text cell of the four bronze tables.
SELECT 'raw_orders' AS table_name, column_name, cell
FROM raw_orders UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (_ingestion_time)))
UNION ALL
SELECT 'raw_customers', column_name, cell
FROM raw_customers UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (_ingestion_time)))
UNION ALL
SELECT 'raw_order_items', column_name, cell
FROM raw_order_items UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (_ingestion_time)))
UNION ALL
SELECT 'raw_holidays', column_name, cell
FROM raw_holidays UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
