-- uses: fact_orders_unique
SELECT date_trunc('month', purchased_at)::DATE AS purchase_month, count(*) AS order_count,
    count(approved_at) AS approved_count, count(shipped_at) AS shipped_count,
    count(delivered_at) AS delivered_count,
    avg(epoch(approved_at - purchased_at) / 3600) FILTER (approved_at >= purchased_at)
        AS approval_hours,
    avg(epoch(shipped_at - approved_at) / 3600) FILTER (shipped_at >= approved_at)
        AS handling_hours,
    avg(epoch(delivered_at - shipped_at) / 3600) FILTER (delivered_at >= shipped_at)
        AS transit_hours
FROM fact_orders_unique
WHERE purchased_at IS NOT NULL
GROUP BY ALL
