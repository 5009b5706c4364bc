SELECT place_id, count(event_id) AS event_count, count(*) FILTER (sig >= 500) AS high_count,
    max(mag) AS max_mag,
    first(event_id ORDER BY mag DESC, time_ms, event_id) FILTER (mag IS NOT NULL)
        AS strongest_event_id,
    max(event_ts) AS last_event_ts
FROM gazetteer LEFT JOIN (SELECT * FROM town_distances WHERE km <= 100) USING (place_id)
GROUP BY ALL
