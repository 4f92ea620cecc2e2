-- uses: dim_date
SELECT date_id, is_holiday, holiday_name FROM dim_date
