SELECT run_date, event_second::DATE AS event_date, country_code, sig_class,
    count(*) AS event_count, avg(mag) AS avg_mag, max(mag) AS max_mag,
    list_sort(list(mag))[(95 * count(mag) + 99) // 100] AS p95_mag
FROM json_silver JOIN json_countries USING (latitude, longitude)
WHERE origin = 'response'
GROUP BY ALL
