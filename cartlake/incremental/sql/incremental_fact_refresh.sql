-- uses: fact_orders_unique, fact_at_cutoff
WITH same_but_for_amounts AS (
    SELECT * EXCLUDE (goods_value, freight_value, total_value) FROM fact_orders_unique
    INTERSECT
    SELECT * EXCLUDE (goods_value, freight_value, total_value) FROM fact_at_cutoff
)
SELECT fresh.*,
    CASE
        WHEN stale.order_id IS NULL THEN 'inserted'
        WHEN order_id IN (SELECT order_id FROM same_but_for_amounts)
            AND abs(fresh.goods_value - stale.goods_value) < 0.005
            AND abs(fresh.freight_value - stale.freight_value) < 0.005
            AND abs(fresh.total_value - stale.total_value) < 0.005 THEN 'unchanged'
        ELSE 'updated'
    END AS change
FROM fact_orders_unique fresh LEFT JOIN fact_at_cutoff stale USING (order_id)
