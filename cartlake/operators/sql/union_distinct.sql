-- uses: dim_date
SELECT DISTINCT date_id FROM dim_date
