-- uses: silver_order_items
SELECT order_id, order_item_id, product_id, price, median(price) OVER sales AS median_price
FROM silver_order_items
WHERE product_id IS NOT NULL AND price > 0
WINDOW sales AS (PARTITION BY product_id)
QUALIFY count(*) OVER sales >= 5 AND (price > 10 * median_price OR price < median_price / 10)
