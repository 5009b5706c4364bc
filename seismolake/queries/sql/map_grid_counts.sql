SELECT zoom, floor(latitude / size)::INT AS cell_y, floor(longitude / size)::INT AS cell_x,
    count(*) AS event_count, count(*) FILTER (sig >= 500) AS high_count,
    max(mag) AS max_mag, max(depth_km) AS max_depth_km
FROM catalogue, (VALUES (0, 8), (1, 2), (2, 0.5), (3, 0.125)) zooms(zoom, size)
GROUP BY ALL
