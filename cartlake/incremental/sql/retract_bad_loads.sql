-- uses: fact_orders_unique, fact_without_bad_loads
WITH same_but_for_amounts AS (
    SELECT * EXCLUDE (goods_value, freight_value, total_value) FROM fact_orders_unique
    INTERSECT
    SELECT * EXCLUDE (goods_value, freight_value, total_value) FROM fact_without_bad_loads
)
SELECT stale.order_id, fresh.* EXCLUDE (order_id),
    CASE
        WHEN fresh.order_id IS NULL THEN 'deleted'
        WHEN order_id IN (SELECT order_id FROM same_but_for_amounts)
            AND abs(fresh.goods_value - stale.goods_value) < 0.005
            AND abs(fresh.freight_value - stale.freight_value) < 0.005
            AND abs(fresh.total_value - stale.total_value) < 0.005 THEN 'unchanged'
        ELSE 'updated'
    END AS change
FROM fact_orders_unique stale LEFT JOIN fact_without_bad_loads fresh USING (order_id)
