-- uses: landed_fields, normalize_column_names
WITH required (dataset, wanted) AS (
    VALUES
        ('orders', ['order_id', 'customer_id', 'order_status', 'order_purchase_timestamp',
            'order_approved_at', 'order_delivered_carrier_date', 'order_delivered_customer_date',
            'order_estimated_delivery_date']),
        ('customers', ['customer_id', 'customer_unique_id', 'customer_zip_code_prefix',
            'customer_city', 'customer_state']),
        ('order_items', ['order_id', 'order_item_id', 'product_id', 'seller_id',
            'shipping_limit_date', 'price', 'freight_value'])
), headers AS (
    SELECT file_name, list(DISTINCT column_name) AS present, bool_and(is_usable) AS usable
    FROM normalize_column_names
    GROUP BY file_name
), sizes AS (
    SELECT file_name, max(record_no) AS last_record FROM landed_fields GROUP BY file_name
)
SELECT file_name, dataset, coalesce(last_record, 0) AS record_count,
    array_to_string(
        list_sort([name FOR name IN wanted IF NOT list_contains(coalesce(present, []), name)]), ','
    ) AS missing_columns,
    coalesce(array_to_string(
        list_sort([name FOR name IN present IF name != '' AND NOT list_contains(wanted, name)]), ','
    ), '') AS extra_columns,
    usable IS FALSE AS bad_header,
    record_count > 0 AND missing_columns = '' AND NOT bad_header AS passed
FROM landing_files
JOIN required USING (dataset)
LEFT JOIN headers USING (file_name)
LEFT JOIN sizes USING (file_name)
