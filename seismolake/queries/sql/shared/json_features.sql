-- Every feature that comes as JSON text, with its origin.
SELECT 'line' AS origin, line_id AS origin_id, 0 AS position, run_date, run_date AS end_date,
    feature
FROM (SELECT *, CASE WHEN json_valid(line_text) THEN line_text::JSON END AS feature
FROM feature_lines)
WHERE json_type(feature) = 'OBJECT'
UNION ALL
SELECT 'response', response_id, unnest(range(len(features))), start_date, end_date, unnest(features)
FROM payloads
UNION ALL
SELECT 'file', file_id, 0, start_date, start_date,
    unnest(json_extract(CASE WHEN json_valid(file_text) THEN file_text::JSON END, '$[*]'))
FROM feature_array_files
