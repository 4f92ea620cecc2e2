-- uses: dim_customer
SELECT COLUMNS(*)::VARCHAR FROM dim_customer
