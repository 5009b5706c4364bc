WITH days AS (
    SELECT floor(latitude)::INT AS cell_lat, floor(longitude)::INT AS cell_lon, event_date,
        count(*) AS n, max(mag) AS max_mag
    FROM catalogue GROUP BY ALL
)
SELECT cell_lat, cell_lon, d.event_date, d.n AS event_count,
    (sum(past.n) - d.n)::BIGINT AS prior_count,
    30 * d.n / nullif(prior_count, 0) AS rate_ratio, d.max_mag
FROM days d JOIN days past USING (cell_lat, cell_lon)
WHERE d.event_date - past.event_date BETWEEN 0 AND 30
GROUP BY cell_lat, cell_lon, d.event_date, d.n, d.max_mag
HAVING d.n >= 5 AND 3 * d.n >= prior_count
