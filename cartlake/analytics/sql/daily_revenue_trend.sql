-- uses: daily_sales
SELECT *,
    sum(revenue) OVER (ORDER BY date_id ROWS 6 PRECEDING) AS revenue_7d,
    sum(revenue) OVER (ORDER BY date_id ROWS 27 PRECEDING) AS revenue_28d,
    sum(revenue) OVER (PARTITION BY year(date_id) ORDER BY date_id) AS revenue_ytd
FROM daily_sales
