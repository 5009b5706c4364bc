SELECT country_code,
    count(*) FILTER (sig_class = 'Low') AS low_count,
    count(*) FILTER (sig_class = 'Moderate') AS medium_count,
    count(*) FILTER (sig_class = 'High') AS high_count
FROM catalogue JOIN countries USING (latitude, longitude)
GROUP BY ALL
