-- uses: typed_orders, silver_holidays
SELECT purchase_date, count(*) AS order_count,
    count(*) FILTER (first_loaded - purchase_date > 30) AS late_order_count,
    EXISTS (FROM silver_holidays WHERE holiday_date = purchase_date) AS is_holiday
FROM (
    SELECT order_id, purchased_at::DATE AS purchase_date, min(_ingestion_time)::DATE AS first_loaded
    FROM typed_orders
    WHERE order_id IS NOT NULL AND purchased_at IS NOT NULL
    GROUP BY ALL
)
GROUP BY purchase_date
