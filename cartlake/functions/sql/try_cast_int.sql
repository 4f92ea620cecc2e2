-- uses: typed_customers
SELECT customer_id, customer_zip_code_prefix, zip_prefix FROM typed_customers
