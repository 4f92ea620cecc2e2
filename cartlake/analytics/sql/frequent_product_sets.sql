-- uses: order_baskets
WITH RECURSIVE contained (order_id, products) AS (
    SELECT order_id, [product_id] FROM order_baskets
    UNION ALL
    SELECT order_id, list_append(products, product_id)
    FROM contained JOIN order_baskets USING (order_id)
    WHERE product_id > products[-1]
    QUALIFY count(*) OVER (PARTITION BY products, product_id)
        >= (SELECT greatest(5, ceil(count(DISTINCT order_id) / 10000)) FROM order_baskets)
)
SELECT array_to_string(products, ',') AS product_ids, len(products)::INTEGER AS set_size,
    count(*) AS basket_count
FROM contained
WHERE len(products) > 1
GROUP BY products
