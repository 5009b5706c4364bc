-- The country of the place nearest in plain degrees, for every epicentre of the typed records.
WITH spots AS (
    SELECT DISTINCT coalesce(latitude, 0) AS latitude, coalesce(longitude, 0) AS longitude
    FROM reports
),
distances AS NOT MATERIALIZED (
    SELECT *, (latitude - plat) * (latitude - plat) + (longitude - plon) * (longitude - plon)
        AS squared
    FROM spots, gazetteer
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
)
SELECT latitude, longitude, arg_min(country_code, place_id) AS country_code
FROM distances
NATURAL JOIN (SELECT latitude, longitude, min(squared) AS squared FROM distances GROUP BY ALL)
GROUP BY ALL
