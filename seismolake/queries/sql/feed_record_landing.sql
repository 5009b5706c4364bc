WITH more AS (
    SELECT *,
        json_extract_string(feature, [
            '$.properties.felt', '$.properties.nst', '$.properties.rms', '$.properties.gap'
        ]) AS texts,
        [if(isfinite(x), x, NULL) FOR x IN [try_cast(t AS DOUBLE) FOR t IN texts]] AS numbers
    FROM json_reports
    WHERE origin = 'response'
)
SELECT origin_id AS response_id, position::INT AS feature_index,
    origin_id * 4194304 + position AS record_id, run_date, event_id,
    CASE WHEN json_type(feature, '$.geometry.coordinates') = 'ARRAY'
        THEN json_array_length(feature, '$.geometry.coordinates')::INT END AS coordinate_count,
    longitude, latitude, depth_km, mag, place, time_ms AS time, updated_ms AS updated, url,
    try_cast(trunc(numbers[1]) AS INT) AS felt, feature ->> '$.properties.status' AS status, sig,
    feature ->> '$.properties.net' AS net, feature ->> '$.properties.ids' AS ids,
    try_cast(trunc(numbers[2]) AS INT) AS nst, numbers[3] AS rms, numbers[4] AS gap,
    mag_type AS magtype, feature ->> '$.properties.type' AS type, title
FROM more
