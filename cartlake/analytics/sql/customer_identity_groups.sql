WITH RECURSIVE filings AS MATERIALIZED (
    SELECT DISTINCT customer_id, customer_unique_id FROM raw_customers WHERE customer_id IS NOT NULL
), reach (customer_id, reached) AS (
    SELECT customer_id, customer_id FROM filings
    UNION
    SELECT reach.customer_id, other.customer_id
    FROM reach
    JOIN filings own ON own.customer_id = reached
    JOIN filings other USING (customer_unique_id)
)
SELECT reach.customer_id, min(reached) AS group_id, count(DISTINCT reached) AS account_count,
    count(DISTINCT customer_unique_id) AS unique_id_count
FROM reach JOIN filings ON filings.customer_id = reached
GROUP BY reach.customer_id
