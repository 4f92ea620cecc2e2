-- uses: quarantine_order_items
SELECT
    count(*) FILTER (contains(reasons, 'null_key')) AS null_key,
    count(*) FILTER (contains(reasons, 'bad_item_id')) AS bad_item_id,
    count(*) FILTER (contains(reasons, 'bad_time')) AS bad_time,
    count(*) FILTER (contains(reasons, 'bad_amount')) AS bad_amount,
    count(*) FILTER (contains(reasons, 'negative_amount')) AS negative_amount
FROM quarantine_order_items
