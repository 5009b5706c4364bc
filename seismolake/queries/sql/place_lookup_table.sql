WITH distances AS NOT MATERIALIZED (
    SELECT y::INT AS cell_lat, x::INT AS cell_lon, place_id, country_code,
        sqrt((y + 0.5e0 - plat) * (y + 0.5e0 - plat) + (x + 0.5e0 - plon) * (x + 0.5e0 - plon))
            AS degrees
    FROM range(-90, 91) ys(y), range(-180, 181) xs(x), gazetteer
)
SELECT cell_lat, cell_lon,
    arg_min(place_id, (degrees, place_id)) AS place_id,
    arg_min(country_code, (degrees, place_id)) AS country_code,
    min(degrees) AS distance_deg, count(*) AS candidate_count,
    count(DISTINCT country_code) = 1 AS single_country
FROM distances
NATURAL JOIN (SELECT cell_lat, cell_lon, min(degrees) AS nearest FROM distances GROUP BY ALL)
WHERE degrees <= nearest + sqrt(2)
GROUP BY ALL
