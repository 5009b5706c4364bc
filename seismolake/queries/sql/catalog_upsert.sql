SELECT event_id, event_ts, event_date, updated_ms, longitude, latitude, depth_km, mag, sig,
    record_id,
    first_run_date, last_run_date
FROM catalogue
JOIN (
    SELECT event_id, min(run_date) AS first_run_date, max(run_date) AS last_run_date
    FROM reports WHERE valid GROUP BY ALL
) USING (event_id)
