SELECT country_code, count(*) AS event_count, count(mag) AS mag_count,
    list_sort(list(mag))[(50 * count(mag) + 99) // 100] AS p50_mag,
    list_sort(list(mag))[(95 * count(mag) + 99) // 100] AS p95_mag,
    list_sort(list(mag))[(99 * count(mag) + 99) // 100] AS p99_mag
FROM catalogue JOIN countries USING (latitude, longitude)
GROUP BY ALL
