SELECT date_trunc('month', event_date)::DATE AS event_month, country_code, sig_class,
    count(*) AS event_count, count(DISTINCT event_date) AS active_days,
    avg(mag) AS avg_mag, max(mag) AS max_mag
FROM catalogue JOIN countries USING (latitude, longitude)
GROUP BY CUBE (event_month, country_code, sig_class)
HAVING count(*) > 0
