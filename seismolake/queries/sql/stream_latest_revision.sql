SELECT event_id, event_ts, updated_ms, longitude, latitude, mag, sig, status, delivery_count
FROM catalogue
JOIN (SELECT event_id, count(*) AS delivery_count FROM reports WHERE valid GROUP BY ALL)
    USING (event_id)
