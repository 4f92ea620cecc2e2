-- Each element of each usable answer of the holiday service.
WITH parsed AS (
    SELECT request_year, url, try_cast(body AS JSON) AS document
    FROM holiday_responses
    WHERE http_status < 400
), elements AS (
    SELECT request_year, url, unnest(json_extract(document, '$[*]')) AS element,
        generate_subscripts(json_extract(document, '$[*]'), 1) AS element_no
    FROM parsed
    WHERE list_has_all(['OBJECT'], json_type(document, '$[*]'))
)
SELECT coalesce(element ->> 'date', 'None') AS raw_date,
    coalesce(element ->> 'name', 'None') AS raw_name,
    coalesce(element ->> 'type', 'None') AS raw_type, request_year, url, element_no
FROM elements
