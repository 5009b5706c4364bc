SELECT origin_id AS line_id, country_code
FROM json_reports LEFT JOIN json_countries USING (latitude, longitude)
WHERE origin = 'line'
