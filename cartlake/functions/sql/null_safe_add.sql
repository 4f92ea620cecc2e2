-- uses: typed_items
SELECT order_id, price_amount AS price, freight_amount AS freight_value,
    list_sum([0, price_amount, freight_amount]) AS total_value
FROM typed_items
