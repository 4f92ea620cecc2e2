-- uses: daily_sales, silver_holidays
WITH holiday AS (
    SELECT * FROM daily_sales SEMI JOIN silver_holidays ON holiday_date = date_id
), ordinary AS (
    SELECT * FROM daily_sales ANTI JOIN silver_holidays ON holiday_date = date_id
)
SELECT holiday.date_id AS holiday_date, holiday.order_count, holiday.revenue,
    count(ordinary.date_id) AS baseline_days, avg(ordinary.order_count) AS baseline_orders,
    avg(ordinary.revenue) AS baseline_revenue,
    holiday.revenue / nullif(baseline_revenue, 0) AS revenue_ratio
FROM holiday LEFT JOIN ordinary ON abs(ordinary.date_id - holiday.date_id) IN (7, 14, 21, 28)
GROUP BY holiday.date_id, holiday.order_count, holiday.revenue
