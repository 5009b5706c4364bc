SELECT end_date AS run_date, event_date, count(event_id) AS quake_count,
    max(mag) AS max_magnitude, avg(mag) AS avg_magnitude, min(mag) AS min_magnitude
FROM json_reports
WHERE origin = 'response'
GROUP BY ALL
