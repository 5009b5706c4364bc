SELECT event_date, count(event_id) AS quake_count,
    max(mag) AS max_magnitude, avg(mag) AS avg_magnitude, min(mag) AS min_magnitude
FROM reports
GROUP BY ALL
ORDER BY event_date NULLS LAST
