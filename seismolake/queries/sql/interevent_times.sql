SELECT cell_lat, cell_lon, count(*) AS event_count,
    list_sort(list(gap))[(count(gap) + 1) // 2] AS median_gap_ms, max(gap) AS max_gap_ms,
    avg(gap) AS mean_gap_ms, stddev_pop(gap) / nullif(avg(gap), 0) AS variation
FROM (
    SELECT floor(latitude)::INT AS cell_lat, floor(longitude)::INT AS cell_lon,
        time_ms - lag(time_ms) OVER (PARTITION BY cell_lat, cell_lon ORDER BY time_ms) AS gap
    FROM catalogue
)
GROUP BY ALL
HAVING count(*) >= 3
