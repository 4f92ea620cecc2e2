-- uses: silver_orders, silver_holidays
SELECT date_id, unnest(date_part(['year', 'month', 'day', 'quarter'], date_id)),
    isodow(date_id) AS iso_weekday, isodow(date_id) > 5 AS is_weekend,
    holiday_date IS NOT NULL AS is_holiday, holiday_name
FROM (SELECT DISTINCT order_purchase_timestamp::DATE AS date_id FROM silver_orders) purchases
FULL JOIN (SELECT holiday_date AS date_id, * FROM silver_holidays) holidays USING (date_id)
WHERE date_id IS NOT NULL
