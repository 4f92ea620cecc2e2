-- uses: typed_orders
WITH purchases AS (
    SELECT DISTINCT customer_id, order_id, purchased_at
    FROM typed_orders
    WHERE customer_id IS NOT NULL AND order_id IS NOT NULL AND purchased_at IS NOT NULL
), starts AS (
    SELECT DISTINCT own.customer_id, own.purchased_at AS session_start
    FROM purchases own
    ANTI JOIN purchases earlier ON earlier.customer_id = own.customer_id
        AND earlier.purchased_at < own.purchased_at
        AND earlier.purchased_at >= own.purchased_at - INTERVAL 30 MINUTE
)
SELECT starts.customer_id, session_start, max(purchased_at) AS session_end,
    count(*) AS purchase_count
FROM purchases
ASOF JOIN starts ON starts.customer_id = purchases.customer_id AND purchased_at >= session_start
GROUP BY ALL
