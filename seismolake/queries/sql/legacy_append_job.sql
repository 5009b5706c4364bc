WITH appended AS (
    SELECT event_id AS id, coalesce(longitude, 0) AS longitude, coalesce(latitude, 0) AS latitude,
        depth_km AS elevation, title, place AS place_description, sig::BIGINT AS sig, mag,
        mag_type AS magtype, if(time_ms IS NULL, TIMESTAMP '1970-01-01', event_ts) AS time,
        updated_ts AS updated, run_date
    FROM json_reports
    WHERE origin = 'response'
)
SELECT appended.* EXCLUDE (run_date), country_code,
    CASE WHEN sig < 100 THEN 'Low' WHEN sig < 500 THEN 'Moderate' ELSE 'High' END AS sig_class
FROM appended
JOIN (SELECT DISTINCT run_date AS run FROM appended) ON run >= run_date AND time > run::TIMESTAMP
LEFT JOIN json_countries USING (latitude, longitude)
