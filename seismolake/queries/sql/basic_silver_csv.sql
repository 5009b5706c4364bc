SELECT nullif(event_id, '') AS event_id,
    replace(strftime(event_ts, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS event_time_utc,
    event_date, mag AS magnitude,
    nullif(place, '') AS place, nullif(title, '') AS title, nullif(url, '') AS url,
    longitude, latitude, depth_km, run_date
FROM json_reports
WHERE origin = 'line'
