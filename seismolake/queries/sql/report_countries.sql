SELECT record_id, country_code
FROM reports LEFT JOIN countries USING (latitude, longitude)
