-- uses: fact_orders_unique, fact_at_cutoff
SELECT coalesce(strftime(purchase_date_id, '%Y-%m'), 'undated') AS purchase_month,
    count(*) AS order_count, count(*) FILTER (is_delivered) AS delivered_count,
    sum(item_count)::BIGINT AS item_count, sum(total_value) AS total_value
FROM (
    SELECT *, true AS is_fresh FROM fact_orders_unique UNION ALL SELECT *, false FROM fact_at_cutoff
)
WHERE is_fresh = (purchase_month = '2018-06')
GROUP BY purchase_month
