WITH old_countries AS (
    SELECT latitude, longitude,
        min((pow(latitude - plat, 2) + pow(longitude - plon, 2), place_id, country_code))[3]
            AS old_country_code
    FROM (SELECT DISTINCT latitude, longitude FROM silver), gazetteer
    WHERE population >= 15000
    GROUP BY ALL
)
SELECT run_date, event_id, old_country_code, country_code
FROM silver
JOIN countries USING (latitude, longitude)
LEFT JOIN old_countries USING (latitude, longitude)
