-- uses: silver_customers, fact_orders
WITH accounts AS (
    SELECT customer_id, customer_unique_id, max(purchase_date_id) AS bought_on,
        count(order_id) AS fact_rows
    FROM silver_customers LEFT JOIN fact_orders USING (customer_id)
    GROUP BY ALL
)
SELECT customer_id,
    max(bought_on) OVER (
        PARTITION BY customer_unique_id, CASE WHEN customer_unique_id IS NULL THEN customer_id END
    ) AS last_purchase_date,
    bronze_rows, fact_rows
FROM accounts
JOIN (SELECT customer_id, count(*) AS bronze_rows FROM raw_customers GROUP BY 1) USING (customer_id)
QUALIFY last_purchase_date < '2017-01-01'
