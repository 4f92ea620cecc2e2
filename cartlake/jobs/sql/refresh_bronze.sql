-- uses: bronze_related_sample
SELECT 'bronze.' || dataset AS table_name, count(*) AS row_count
FROM bronze_related_sample
GROUP BY dataset
