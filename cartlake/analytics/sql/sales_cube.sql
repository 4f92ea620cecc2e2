-- uses: fact_orders_unique
SELECT grouping(purchase_month, customer_state, status_id)::INTEGER AS grouping_level,
    purchase_month, customer_state, status_id, count(*) AS order_count,
    count(*) FILTER (is_late) AS late_count, sum(item_count)::BIGINT AS item_count,
    sum(total_value) AS revenue
FROM (
    SELECT *, date_trunc('month', purchase_date_id)::DATE AS purchase_month FROM fact_orders_unique
)
GROUP BY CUBE (purchase_month, customer_state, status_id)
