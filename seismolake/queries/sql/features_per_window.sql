SELECT start_date, end_date,
    sum(coalesce(json_array_length(document, '$.features'), json_array_length(document), 0))::BIGINT
        AS feature_count
FROM payloads
GROUP BY ALL
