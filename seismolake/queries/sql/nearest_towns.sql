SELECT event_id, (row_number() OVER (PARTITION BY event_id ORDER BY km, place_id))::INT AS rank,
    place_id, place_name, country_code, km AS distance_km
FROM town_distances
JOIN (SELECT event_id, list_max(min(km, 3)) AS third FROM town_distances GROUP BY ALL)
    USING (event_id)
WHERE km <= third
QUALIFY rank <= 3
