-- uses: check_not_empty
SELECT * FROM check_not_empty WHERE check_name = 'bronze.orders'
