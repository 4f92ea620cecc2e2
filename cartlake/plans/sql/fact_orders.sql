-- uses: fact_orders_unique, silver_holidays
SELECT fact.*
FROM fact_orders_unique fact LEFT JOIN silver_holidays ON holiday_date = purchase_date_id
