SELECT record_id, event_id, time_ms, updated_ms, longitude, latitude, depth_km, mag, sig
FROM reports
WHERE event_id IS NOT NULL AND event_ts IS NOT NULL
