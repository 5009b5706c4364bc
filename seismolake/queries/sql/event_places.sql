WITH distances AS NOT MATERIALIZED (
    SELECT event_id, place_id, place_name,
        sqrt((latitude - plat) * (latitude - plat) + (longitude - plon) * (longitude - plon))
            AS distance_deg
    FROM catalogue, gazetteer
)
SELECT * FROM distances
NATURAL JOIN (SELECT event_id, min(distance_deg) AS distance_deg FROM distances GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY place_id) = 1
