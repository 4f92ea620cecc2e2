-- uses: fact_orders_unique
SELECT date_id, count(order_id) AS order_count, coalesce(sum(total_value), 0) AS revenue
FROM (
    SELECT unnest(
        generate_series(min(purchase_date_id), max(purchase_date_id), INTERVAL 1 DAY)
    )::DATE AS date_id
    FROM fact_orders_unique
)
LEFT JOIN fact_orders_unique ON purchase_date_id = date_id
GROUP BY date_id
