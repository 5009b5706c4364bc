SELECT response_id,
    CASE
        WHEN json_type(document) IN ('OBJECT', 'ARRAY') THEN lower(json_type(document))
        WHEN json_valid(body) THEN 'scalar'
        WHEN regexp_matches(body, '\S') THEN 'invalid'
        ELSE 'empty'
    END AS shape,
    CASE
        WHEN usable THEN NULL
        WHEN http_status = 200 THEN shape || '_body'
        ELSE coalesce('http_' || http_status, 'no_answer')
    END AS rejection
FROM payloads
