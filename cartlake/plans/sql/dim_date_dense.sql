-- uses: dim_date, silver_holidays
WITH days AS (
    SELECT unnest(generate_series(min(date_id), max(date_id), INTERVAL 1 DAY))::DATE AS date_id
    FROM dim_date
), marked AS (
    SELECT date_id, isodow(date_id) AS iso_weekday, count(holiday_date) > 0 AS is_holiday,
        string_agg(DISTINCT holiday_name, '; ' ORDER BY holiday_name) AS holiday_names,
        isodow(date_id) <= 5 AND count(holiday_date) = 0 AS is_business_day
    FROM days LEFT JOIN silver_holidays ON holiday_date = date_id
    GROUP BY date_id
)
SELECT *, count(*) FILTER (is_business_day) OVER (ORDER BY date_id) AS business_day_no FROM marked
