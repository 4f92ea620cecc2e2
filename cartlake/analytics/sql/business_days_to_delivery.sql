-- uses: fact_orders_unique, silver_holidays
WITH spans AS (
    SELECT order_id, purchase_date_id AS bought, delivered_at::DATE AS arrived,
        estimated_delivery_at::DATE AS promised,
        unnest(generate_series(least(bought, promised, arrived), arrived, INTERVAL 1 DAY)) AS day
    FROM fact_orders_unique
    WHERE bought IS NOT NULL AND arrived IS NOT NULL
), marked AS (
    SELECT *, isodow(day) <= 5 AND holiday_date IS NULL AS is_working
    FROM spans LEFT JOIN (SELECT DISTINCT holiday_date FROM silver_holidays) ON holiday_date = day
)
SELECT order_id,
    IF(arrived < bought, NULL, count(*) FILTER (is_working AND day > bought)) AS business_days,
    IF(promised IS NULL, NULL, count(*) FILTER (is_working AND day > promised))
        AS business_days_late
FROM marked
GROUP BY order_id, bought, arrived, promised
