WITH parsed AS (
    SELECT request_year, http_status, try_cast(body AS JSON) AS document,
        CASE WHEN http_status < 400 AND json_type(document) = 'ARRAY'
            THEN json_extract(document, '$[*]') END AS elements
    FROM holiday_responses
)
SELECT request_year,
    CASE
        WHEN http_status >= 400 THEN 'http_error'
        WHEN elements IS NULL THEN 'not_array'
        WHEN len(elements) = 0 THEN 'empty'
        ELSE 'ok'
    END AS verdict,
    len(elements) AS element_count,
    len([e FOR e IN elements IF ((e ->> 'date') || (e ->> 'name') || (e ->> 'type')) IS NULL])
        AS incomplete_count
FROM parsed
