SELECT event_date, country_code, sig_class,
    count(*) AS event_count, avg(mag) AS avg_mag, max(mag) AS max_mag
FROM catalogue JOIN countries USING (latitude, longitude)
GROUP BY ALL
