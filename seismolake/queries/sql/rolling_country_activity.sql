WITH days AS (
    SELECT country_code, event_date, count(*) AS n, max(mag) AS max_mag
    FROM catalogue JOIN countries USING (latitude, longitude)
    GROUP BY ALL
)
SELECT country_code, d.event_date, d.n AS event_count,
    sum(if(d.event_date - past.event_date < 7, past.n, 0))::BIGINT AS count_7d,
    sum(if(d.event_date - past.event_date BETWEEN 7 AND 13, past.n, 0))::BIGINT AS previous_7d,
    sum(past.n)::BIGINT AS count_30d, max(past.max_mag) AS max_mag_30d
FROM days d JOIN days past USING (country_code)
WHERE d.event_date - past.event_date BETWEEN 0 AND 29
GROUP BY ALL
