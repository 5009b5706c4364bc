WITH appended AS (
    SELECT event_id AS id, coalesce(longitude, 0) AS longitude, coalesce(latitude, 0) AS latitude,
        sig::BIGINT AS sig, mag, if(time_ms IS NULL, TIMESTAMP '1970-01-01', event_ts) AS time,
        sig_class, run_date
    FROM json_reports
    WHERE origin = 'file'
)
SELECT id, longitude, latitude, sig, mag, time, country_code, sig_class
FROM appended
JOIN (SELECT DISTINCT run_date AS run FROM appended) ON run >= run_date AND time > run::TIMESTAMP
LEFT JOIN json_countries USING (latitude, longitude)
