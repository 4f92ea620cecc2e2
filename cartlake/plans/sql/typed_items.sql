-- Every raw item row, with its typed values beside the text.
SELECT *,
    CASE WHEN regexp_full_match(order_item_id, '\s*[+-]?\d+\s*')
        THEN try_cast(order_item_id AS INTEGER) END AS item_no,
    try_cast(trim(shipping_limit_date) AS TIMESTAMP) AS ship_by,
    try_cast(price AS DOUBLE) AS price_amount,
    try_cast(freight_value AS DOUBLE) AS freight_amount,
    rank() OVER (
        ORDER BY shipping_limit_date DESC NULLS LAST, product_id, seller_id, price, freight_value,
            _ingestion_source_file, _ingestion_layer
    ) AS preference
FROM raw_order_items
