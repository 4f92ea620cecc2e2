-- uses: fact_order_items
WITH ranked AS (
    SELECT purchase_month,
        row_number() OVER (PARTITION BY purchase_month ORDER BY count(*) DESC, product_id)
            AS product_rank,
        product_id, count(*) AS units, count(DISTINCT order_id) AS order_count,
        coalesce(sum(price), 0) AS goods_value
    FROM (
        SELECT *, date_trunc('month', purchase_date_id)::DATE AS purchase_month
        FROM fact_order_items
        WHERE product_id IS NOT NULL AND purchase_date_id IS NOT NULL
    )
    GROUP BY purchase_month, product_id
)
SELECT own.*, earlier.product_rank AS previous_rank
FROM ranked own
LEFT JOIN ranked earlier ON earlier.product_id = own.product_id
    AND earlier.purchase_month = own.purchase_month - INTERVAL 1 MONTH
WHERE own.product_rank <= 10
