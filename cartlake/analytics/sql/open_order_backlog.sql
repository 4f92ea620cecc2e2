-- uses: fact_orders_unique
WITH expected AS (
    SELECT * FROM fact_orders_unique WHERE (status_id IN ('canceled', 'unavailable')) IS NOT TRUE
), days AS (
    SELECT unnest(
        generate_series(min(purchase_date_id), max(purchase_date_id), INTERVAL 1 DAY)
    )::DATE AS date_id
    FROM expected
)
SELECT date_id, customer_state, count(*) AS open_orders,
    count(*) FILTER (estimated_delivery_at::DATE < date_id) AS overdue_orders,
    sum(item_count)::BIGINT AS open_items
FROM days
JOIN expected ON purchase_date_id <= date_id
    AND coalesce(delivered_at::DATE, 'infinity'::DATE) > date_id
GROUP BY ALL
