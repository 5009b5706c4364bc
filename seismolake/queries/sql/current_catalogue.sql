SELECT record_id, event_id, time_ms, updated_ms, longitude, latitude, depth_km, mag, sig
FROM catalogue
