WITH arrivals AS (
    SELECT *, first(record_id) OVER (PARTITION BY event_id ORDER BY run_date, record_id)
        AS first_record
    FROM reports WHERE valid
),
alerts AS (
    SELECT * FROM arrivals WHERE sig >= 500
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY run_date, record_id) = 1
)
SELECT event_id, record_id, run_date, mag, sig, first_record != record_id AS upgraded,
    place_id, country_code,
    12742 * asin(least(1, sqrt(
        pow(sin(radians(latitude - plat) / 2), 2)
        + cos(radians(latitude)) * cos(radians(plat))
        * pow(sin(radians(longitude - plon) / 2), 2)
    ))) AS distance_km
FROM alerts, gazetteer
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY distance_km, place_id) = 1
