-- uses: fact_orders_unique
WITH cities AS (
    SELECT customer_state, customer_city, count(*) AS order_count,
        round(sum(total_value), 2) AS revenue
    FROM fact_orders_unique
    WHERE customer_state IS NOT NULL AND customer_city IS NOT NULL
    GROUP BY ALL
)
SELECT customer_state,
    row_number() OVER (in_state ORDER BY revenue DESC, customer_city)::INTEGER AS city_rank,
    customer_city, order_count, revenue,
    revenue / nullif(sum(revenue) OVER in_state, 0) AS state_share
FROM cities
WINDOW in_state AS (PARTITION BY customer_state)
QUALIFY city_rank <= 5
