SELECT record_id, event_id, time_ms, updated_ms, longitude, latitude, depth_km, mag, sig
FROM reports
WHERE event_date BETWEEN DATE '2024-01-31' AND DATE '2024-02-29'
