-- uses: fact_orders_unique, dim_customer
WITH months AS (
    SELECT date_trunc('month', purchase_date_id)::DATE AS purchase_month, count(*) AS order_count,
        count(*) FILTER (status_id = 'canceled') AS canceled_count,
        count(DISTINCT customer_unique_id) AS shopper_count, sum(total_value) AS revenue,
        sum(freight_value) AS freight_value, avg(total_value) AS average_order_value
    FROM fact_orders_unique LEFT JOIN dim_customer USING (customer_id)
    WHERE purchase_date_id IS NOT NULL
    GROUP BY ALL
)
SELECT own.*, own.revenue / nullif(last_month.revenue, 0) AS ratio_to_previous_month,
    own.revenue / nullif(last_year.revenue, 0) AS ratio_to_previous_year
FROM months own
LEFT JOIN months last_month ON last_month.purchase_month = own.purchase_month - INTERVAL 1 MONTH
LEFT JOIN months last_year ON last_year.purchase_month = own.purchase_month - INTERVAL 1 YEAR
