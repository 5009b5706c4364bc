-- Every response, with its features if it is usable.
SELECT *,
    CASE WHEN json_valid(body) THEN body::JSON END AS document,
    coalesce(http_status = 200 AND json_type(document) = 'OBJECT', false) AS usable,
    CASE WHEN usable THEN json_extract(document, '$.features[*]') END AS features
FROM feed_responses
