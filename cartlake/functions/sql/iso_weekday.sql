-- uses: timestamp_to_date
SELECT *, isodow(purchase_date) AS iso_weekday, isodow(purchase_date) > 5 AS is_weekend
FROM timestamp_to_date
