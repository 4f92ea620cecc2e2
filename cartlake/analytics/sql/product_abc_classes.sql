-- uses: fact_order_items
WITH products AS (
    SELECT product_id, sum(price)::DECIMAL(28, 2) AS amount
    FROM fact_order_items
    WHERE product_id IS NOT NULL
    GROUP BY product_id
    HAVING amount > 0
)
SELECT product_id, row_number() OVER best_first AS product_rank, amount::DOUBLE AS revenue,
    sum(amount) OVER best_first / sum(amount) OVER () AS cumulative_share,
    CASE
        WHEN sum(amount) OVER best_first - amount < 0.8 * sum(amount) OVER () THEN 'A'
        WHEN sum(amount) OVER best_first - amount < 0.95 * sum(amount) OVER () THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM products
WINDOW best_first AS (ORDER BY amount DESC, product_id)
