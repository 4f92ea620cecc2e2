-- uses: typed_orders
WITH per_load AS (
    SELECT DISTINCT ON (order_id, _ingestion_time) order_id, _ingestion_time AS loaded_at, status
    FROM typed_orders
    WHERE order_id IS NOT NULL AND status IS NOT NULL
    ORDER BY preference
), run_starts AS (
    SELECT * FROM per_load
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY order_id ORDER BY loaded_at)
)
SELECT earlier.status AS from_status, later.status AS to_status, count(*) AS transition_count,
    count(DISTINCT later.order_id) AS order_count,
    avg(epoch(later.loaded_at - earlier.loaded_at) / 3600) AS mean_hours
FROM run_starts later
ASOF JOIN run_starts earlier
    ON later.order_id = earlier.order_id AND later.loaded_at > earlier.loaded_at
GROUP BY ALL
