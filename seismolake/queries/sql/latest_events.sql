SELECT (row_number() OVER (ORDER BY time_ms DESC, event_id))::INT AS rank,
    record_id, event_id, time_ms, updated_ms, longitude, latitude, depth_km, mag, sig
FROM catalogue
QUALIFY rank <= 10
