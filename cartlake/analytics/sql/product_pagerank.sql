-- uses: product_links
WITH RECURSIVE links AS MATERIALIZED (
    SELECT *, pair_count / sum(pair_count) OVER (PARTITION BY product_a) AS share,
        count(DISTINCT product_a) OVER () AS products
    FROM product_links
), walk (step, product_id, neighbor_count, score) AS (
    SELECT 0, product_a, count(*), 1 / max(products) FROM links GROUP BY product_a
    UNION ALL
    SELECT step + 1, product_b, count(*), 0.15 / max(products) + 0.85 * sum(score * share)
    FROM walk JOIN links ON product_a = product_id
    WHERE step < 10
    GROUP BY step, product_b
)
SELECT product_id, neighbor_count, score FROM walk WHERE step = 10
