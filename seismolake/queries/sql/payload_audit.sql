SELECT response_id,
    CASE
        WHEN json_type(document) IN ('OBJECT', 'ARRAY') THEN lower(json_type(document))
        WHEN json_valid(body) THEN 'scalar'
        WHEN regexp_matches(body, '\S') THEN 'invalid'
        ELSE 'empty'
    END AS shape,
    coalesce(json_array_length(document, '$.features'), json_array_length(document), 0)::BIGINT
        AS feature_count,
    if(json_type(document, '$.metadata.count') IN ('BIGINT', 'UBIGINT'),
        try_cast(document ->> '$.metadata.count' AS BIGINT), NULL) AS declared_count,
    feature_count = declared_count AS count_matches,
    usable
FROM payloads
