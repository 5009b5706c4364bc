SELECT event_id, mag, count(*) FILTER (km <= 100) AS place_count,
    count(DISTINCT country_code) FILTER (km <= 100) AS country_count,
    coalesce(sum(population) FILTER (km <= 30), 0)::BIGINT AS population_30km,
    coalesce(sum(population) FILTER (km <= 100), 0)::BIGINT AS population_100km
FROM town_distances
WHERE mag >= 4.5
GROUP BY ALL
