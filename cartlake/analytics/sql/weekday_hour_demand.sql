-- uses: fact_orders_unique
WITH cells AS (
    SELECT *, unnest(range(24)) AS hour_of_day
    FROM (
        SELECT *, unnest(range(1, 8)) AS iso_weekday
        FROM (SELECT unnest([false, true]) AS on_holiday)
    )
)
SELECT on_holiday, iso_weekday, hour_of_day, count(order_id) AS order_count,
    coalesce(sum(total_value), 0) AS revenue,
    count(order_id) / nullif(sum(count(order_id)) OVER (PARTITION BY on_holiday), 0) AS order_share
FROM cells
LEFT JOIN fact_orders_unique ON purchased_on_holiday = on_holiday
    AND isodow(purchased_at) = iso_weekday AND hour(purchased_at) = hour_of_day
GROUP BY on_holiday, iso_weekday, hour_of_day
