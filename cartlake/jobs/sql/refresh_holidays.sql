-- uses: bronze_holidays
SELECT * FROM bronze_holidays
