SELECT origin_id AS line_id, event_id, time_ms, updated_ms, longitude, latitude, depth_km, mag, sig
FROM json_reports
WHERE origin = 'line'
