-- uses: fact_orders_unique
SELECT * EXCLUDE (days), days[(timed_count + 1) // 2] AS median_days,
    days[(9 * timed_count + 9) // 10] AS p90_days
FROM (
    SELECT customer_state, count(*) AS delivered_count, count(*) FILTER (is_late) AS late_count,
        late_count / delivered_count AS late_rate, count(days_to_delivery) AS timed_count,
        avg(days_to_delivery) AS mean_days, list(days_to_delivery ORDER BY days_to_delivery) AS days
    FROM fact_orders_unique
    WHERE is_delivered
    GROUP BY customer_state
)
