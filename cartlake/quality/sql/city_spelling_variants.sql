-- DuckDB counts edits in bytes, so the no-break space is first replaced by a one-byte stand-in.
-- uses: dim_customer
WITH spellings AS (
    SELECT state, city, count(*) AS customer_count,
        replace(strip_accents(city), chr(160), chr(1)) AS folded
    FROM dim_customer
    WHERE state != '' AND city != ''
    GROUP BY state, city
), best AS (
    SELECT DISTINCT ON (state, own.city)
        state, own.city, own.customer_count, other.city AS suggested_city,
        other.customer_count AS suggested_count
    FROM spellings own JOIN spellings other USING (state)
    WHERE CASE WHEN abs(length(own.folded) - length(other.folded)) <= 1
        THEN levenshtein(own.folded, other.folded) <= 1 END
    ORDER BY other.customer_count DESC, other.city
)
SELECT * FROM best WHERE suggested_city != city
