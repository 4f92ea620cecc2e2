-- uses: timestamp_to_date
SELECT *, unnest(date_part(['year', 'month', 'day', 'quarter'], purchase_date))
FROM timestamp_to_date
