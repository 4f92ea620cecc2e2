-- uses: fact_order_items
WITH days AS (
    SELECT seller_id, product_id, purchase_date_id AS day, min(price) AS price, count(*) AS units
    FROM fact_order_items
    WHERE seller_id || product_id || purchase_date_id IS NOT NULL AND price > 0
    GROUP BY ALL
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY seller_id, product_id ORDER BY day)
        - row_number() OVER (PARTITION BY seller_id, product_id, price ORDER BY day) AS island
    FROM days
)
SELECT seller_id, product_id, min(day) AS first_date, max(day) AS last_date, price,
    lag(price) OVER (PARTITION BY seller_id, product_id ORDER BY min(day)) AS previous_price,
    sum(units)::BIGINT AS units
FROM islands
GROUP BY seller_id, product_id, price, island
