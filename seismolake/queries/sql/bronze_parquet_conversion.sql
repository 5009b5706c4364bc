SELECT line_id, l.run_date,
    CASE
        WHEN origin IS NOT NULL THEN 'stored'
        WHEN regexp_matches(line_text, '\S') THEN 'corrupt'
        ELSE 'blank'
    END AS outcome,
    event_id,
    if(json_type(feature, '$.geometry.coordinates') = 'ARRAY',
        json_array_length(feature, '$.geometry.coordinates'), NULL)::INT AS coordinate_count,
    longitude, latitude, depth_km, time_ms, updated_ms, mag, sig
FROM feature_lines l LEFT JOIN json_reports ON origin = 'line' AND origin_id = line_id
