-- uses: silver_orders, silver_holidays
SELECT order_id, order_purchase_timestamp::DATE AS purchase_date_id,
    count(holiday_date) AS holiday_count
FROM silver_orders LEFT JOIN silver_holidays ON holiday_date = order_purchase_timestamp::DATE
GROUP BY ALL
