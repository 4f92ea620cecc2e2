-- uses: typed_items
SELECT _ingestion_time::DATE AS load_date, count(*) AS row_count,
    count(*) - count(order_id || order_item_id) AS null_key_count,
    count(*) FILTER (
        price IS NOT NULL AND price_amount IS NULL
        OR freight_value IS NOT NULL AND freight_amount IS NULL
    ) AS unreadable_count,
    count(*) FILTER (least(price_amount, freight_amount) < 0) AS negative_count,
    negative_count = 0 AS passed
FROM typed_items
GROUP BY load_date
