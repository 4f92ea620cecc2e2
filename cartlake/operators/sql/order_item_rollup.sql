-- uses: silver_order_items
SELECT order_id, item_count, goods AS goods_value, freight AS freight_value,
    goods + freight AS total_value
FROM (
    SELECT order_id, count(*) AS item_count, coalesce(sum(price), 0) AS goods,
        coalesce(sum(freight_value), 0) AS freight
    FROM silver_order_items
    GROUP BY order_id
)
