-- uses: fact_orders_unique
SELECT * FROM fact_orders_unique
