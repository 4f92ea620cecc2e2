SELECT DISTINCT COLUMNS('^customer_') FROM raw_customers WHERE customer_id IS NOT NULL
