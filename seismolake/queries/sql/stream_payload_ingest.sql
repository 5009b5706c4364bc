SELECT origin_id AS response_id, position::INT AS feature_index, run_date, event_id,
    time_ms, updated_ms, longitude, latitude, mag
FROM json_reports
WHERE origin = 'response'
