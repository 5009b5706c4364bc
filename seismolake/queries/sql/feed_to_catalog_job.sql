SELECT event_id, run_date, event_ts, updated_ms, longitude, latitude, mag, sig,
    feature ->> '$.properties.net' AS net, country_code, sig_class,
    count(DISTINCT run_date) OVER (PARTITION BY event_id) AS gold_rows
FROM json_reports JOIN json_countries USING (latitude, longitude)
WHERE origin = 'response' AND valid
QUALIFY row_number() OVER (
    PARTITION BY event_id ORDER BY updated_ms DESC NULLS LAST, origin_id DESC, position DESC
) = 1
