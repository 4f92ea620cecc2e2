-- uses: order_baskets, product_links
WITH supports AS (SELECT product_id, count(*) AS baskets FROM order_baskets GROUP BY ALL)
SELECT product_a, product_b, pair_count, a.baskets AS count_a, b.baskets AS count_b,
    pair_count / count_a AS confidence,
    pair_count * (SELECT count(DISTINCT order_id) FROM order_baskets) / (count_a * count_b) AS lift
FROM product_links
JOIN supports a ON a.product_id = product_a
JOIN supports b ON b.product_id = product_b
WHERE product_a < product_b AND pair_count >= 2
