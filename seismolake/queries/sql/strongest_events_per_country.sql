SELECT country_code, date_trunc('month', event_date)::DATE AS event_month,
    (row_number() OVER (PARTITION BY country_code, event_month ORDER BY mag DESC, time_ms,
        event_id))::INT
        AS rank,
    event_id, event_ts, mag, title
FROM catalogue JOIN countries USING (latitude, longitude)
WHERE mag IS NOT NULL
QUALIFY rank <= 5
