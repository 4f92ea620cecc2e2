-- Readers see the rows without a negative total either way: if the full fact passes, that is all.
-- uses: fact_orders
WITH counted AS (
    SELECT count(*) FILTER (total_value >= 0) AS good, count(*) FILTER (total_value < 0) AS bad,
        coalesce(sum(total_value) FILTER (total_value >= 0), 0) AS good_value
    FROM fact_orders
)
SELECT 1 AS candidate_no, good AS candidate_rows, 0 AS violations, good > 0 AS published,
    good AS visible_rows, good_value AS visible_value
FROM counted
UNION ALL
SELECT 2, good + bad, bad, good > 0 AND bad = 0, good, good_value FROM counted
