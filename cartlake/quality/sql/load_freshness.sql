-- uses: typed_orders
SELECT _ingestion_time::DATE AS load_date, count(*) AS row_count,
    count(*) - count(lag_hours) AS undated_count, count(*) FILTER (lag_hours > 24) AS late_count,
    max(lag_hours) AS max_lag_hours
FROM (
    SELECT _ingestion_time,
        epoch(_ingestion_time - greatest(purchased_at, approved_at, shipped_at, delivered_at))
            / 3600 AS lag_hours
    FROM typed_orders
)
GROUP BY load_date
