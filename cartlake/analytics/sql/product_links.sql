-- uses: order_baskets
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_count
FROM order_baskets a JOIN order_baskets b USING (order_id)
WHERE a.product_id != b.product_id
GROUP BY ALL
