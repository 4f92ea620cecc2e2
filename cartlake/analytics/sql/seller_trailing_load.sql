-- uses: silver_order_items
SELECT DISTINCT seller_id, shipping_limit_date,
    count(*) OVER (by_deadline RANGE CURRENT ROW) AS units_due,
    count(*) OVER (by_deadline RANGE 168 * 3600000000 - 1 PRECEDING) AS units_7d,
    count(*) OVER by_deadline AS units_to_date
FROM silver_order_items
WHERE seller_id IS NOT NULL AND shipping_limit_date IS NOT NULL
WINDOW by_deadline AS (PARTITION BY seller_id ORDER BY epoch_us(shipping_limit_date))
