SELECT event_id AS id, coalesce(longitude, 0) AS longitude, coalesce(latitude, 0) AS latitude,
    depth_km AS elevation, title, place AS place_description, sig::BIGINT AS sig, mag,
    mag_type AS magtype, if(time_ms IS NULL, TIMESTAMP '1970-01-01', event_ts) AS time,
    updated_ts AS updated
FROM reports
