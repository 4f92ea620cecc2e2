-- uses: silver_orders
WITH steps AS (
    SELECT order_id, unnest([1, 2, 3, 4]) AS step,
        unnest(['purchased', 'approved', 'shipped', 'delivered']) AS milestone,
        unnest([order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
            order_delivered_customer_date]) AS reached_at
    FROM silver_orders
)
SELECT order_id, milestone, lag(milestone) OVER life AS previous_milestone,
    epoch(lag(reached_at) OVER life - reached_at) / 3600 AS hours_early
FROM steps
WHERE reached_at IS NOT NULL
WINDOW life AS (PARTITION BY order_id ORDER BY step)
QUALIFY hours_early > 0
