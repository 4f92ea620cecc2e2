-- uses: api_lineage
SELECT * FROM api_lineage WHERE year::BIGINT BETWEEN 2016 AND 2018
