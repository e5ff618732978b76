-- Each page once, with its outcome and, if that is ok, its records.
WITH parsed AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS document FROM api_pages
)
SELECT * EXCLUDE (document),
    CASE
        WHEN status_code IS DISTINCT FROM 200 THEN 'http_error'
        WHEN json_type(document, '$.results') = 'ARRAY' THEN 'ok'
        ELSE 'bad_page'
    END AS outcome,
    CASE WHEN outcome = 'ok' THEN json_extract(document, '$.results[*]') END AS records
FROM parsed
