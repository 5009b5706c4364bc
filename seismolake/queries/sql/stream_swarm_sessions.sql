WITH gaps AS (
    SELECT *, floor(latitude)::INT AS cell_lat, floor(longitude)::INT AS cell_lon,
        time_ms - lag(time_ms) OVER (PARTITION BY cell_lat, cell_lon ORDER BY time_ms) AS gap
    FROM reports WHERE valid
),
bursts AS (
    SELECT *,
        count(*) FILTER (gap > 6 * 3600000) OVER (PARTITION BY cell_lat, cell_lon ORDER BY time_ms)
            AS burst
    FROM gaps
)
SELECT cell_lat, cell_lon, min(event_ts) AS first_ts, max(event_ts) AS last_ts,
    count(DISTINCT event_id) AS event_count, max(mag) AS max_mag
FROM bursts
GROUP BY cell_lat, cell_lon, burst
HAVING event_count >= 5
