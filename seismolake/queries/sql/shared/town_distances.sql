-- Every event with every place, and the distance between them.
SELECT event_id, time_ms, event_ts, mag, sig, place_id, place_name, country_code, population,
    12742 * asin(least(1, sqrt(
        pow(sin(radians(latitude - plat) / 2), 2)
        + cos(radians(latitude)) * cos(radians(plat))
        * pow(sin(radians(longitude - plon) / 2), 2)
    ))) AS km
FROM catalogue, gazetteer
