SELECT net, count(*) AS event_count, count(mag) AS mag_count,
    list_sort(list(mag))[(95 * count(mag) + 99) // 100] AS p95_mag
FROM catalogue
GROUP BY ALL
