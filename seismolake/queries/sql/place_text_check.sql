WITH stated AS (
    SELECT event_id, latitude, longitude, unnest(regexp_extract(
        trim(place, ' '), '(?s)^([0-9]+) ?km ([NESW]{1,3}) of (.*), (.*)$',
        ['digits', 'direction', 'town', 'region']
    ))
    FROM catalogue
)
SELECT event_id, digits::DOUBLE AS stated_km, direction, town, region, place_id,
    if(place_id IS NULL, NULL, 12742 * asin(least(1, sqrt(
        pow(sin(radians(latitude - plat) / 2), 2)
        + cos(radians(latitude)) * cos(radians(plat))
        * pow(sin(radians(longitude - plon) / 2), 2)
    )))) AS actual_km
FROM stated LEFT JOIN gazetteer ON place_name = town AND admin1 = region
WHERE digits != ''
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY actual_km, place_id) = 1
