-- uses: shopper_orders
WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (
        SELECT customer_unique_id, date_trunc('month', min(purchase_date_id))::DATE AS cohort_month
        FROM shopper_orders
        GROUP BY customer_unique_id
    )
)
SELECT cohort_month, datediff('month', cohort_month, purchase_date_id)::INTEGER AS month_offset,
    cohort_size, count(DISTINCT customer_unique_id) AS active_shoppers,
    active_shoppers / cohort_size AS retention, sum(total_value) AS revenue
FROM shopper_orders JOIN cohorts USING (customer_unique_id)
GROUP BY cohort_month, month_offset, cohort_size
