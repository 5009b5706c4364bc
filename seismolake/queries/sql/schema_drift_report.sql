SELECT entry.key AS property,
    CASE
        WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN entry.type = 'VARCHAR' THEN 'string'
        ELSE lower(entry.type)
    END AS json_type,
    count(*) AS line_count, min(run_date) AS first_run_date, max(run_date) AS last_run_date,
    entry.key IN ('time', 'updated', 'mag', 'magType', 'sig', 'place', 'title', 'url') AS is_read
FROM json_features, json_each(feature, '$.properties') entry
WHERE origin = 'line' AND json_type(feature, '$.properties') = 'OBJECT'
GROUP BY ALL
