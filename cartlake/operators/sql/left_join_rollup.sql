-- uses: fact_orders_unique
SELECT order_id, item_count, goods_value, freight_value, total_value FROM fact_orders_unique
