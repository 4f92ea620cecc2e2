-- uses: silver_orders, silver_order_items, fact_orders
WITH in_silver AS (
    SELECT
        IF(silver_orders.order_id IS NULL, 'orphan',
            coalesce(strftime(order_purchase_timestamp, '%Y-%m'), 'undated')) AS period,
        count(*) AS items, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS amount
    FROM silver_order_items LEFT JOIN silver_orders USING (order_id)
    GROUP BY ALL
), in_fact AS (
    SELECT coalesce(strftime(purchase_date_id, '%Y-%m'), 'undated') AS period,
        sum(item_count)::BIGINT AS items, sum(total_value) AS amount
    FROM fact_orders
    GROUP BY ALL
)
SELECT period,
    coalesce(in_silver.items, 0) AS silver_items, coalesce(in_silver.amount, 0) AS silver_value,
    coalesce(in_fact.items, 0) AS fact_items, coalesce(in_fact.amount, 0) AS fact_value,
    silver_items = fact_items AS balanced
FROM in_silver FULL JOIN in_fact USING (period)
