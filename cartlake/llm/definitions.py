"""DuckDB reference implementations, used to test the queries that can be expressed in plain SQL."""

JACCARD_GROUPS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[start:start + 2], ' ') AS shingle
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 1, 2))) AS start FROM words)
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS size FROM words LEFT JOIN shingles USING (doc_id) GROUP BY 1
), links AS (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
          FROM shingles x JOIN shingles y USING (shingle) GROUP BY 1, 2)
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 90 * (x.size + y.size - shared)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, size AS n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY 1, 2
"""

DEDUPLICATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(string_split(text, chr(10))) AS line,
           unnest(range(len(string_split(text, chr(10))))) AS number
    FROM documents
), windows AS (
    SELECT doc_id, number AS first, lead(number, 2) OVER own AS last,
           [content, lead(content) OVER own, lead(content, 2) OVER own] AS contents
    FROM (SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content
          FROM lines)
    WHERE content != ''
    WINDOW own AS (PARTITION BY doc_id ORDER BY number)
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(first, last + 1)) AS number, true AS is_removed
    FROM (SELECT * FROM windows WHERE last IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, first) > 1)
)
SELECT doc_id,
       CASE WHEN count(line) > 0 THEN
           coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (is_removed IS NULL), '')
       END AS text,
       count(is_removed) AS n_removed_lines
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN removed USING (doc_id, number)
GROUP BY doc_id
"""
