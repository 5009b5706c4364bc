SELECT event_id,
    replace(strftime(event_ts, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS event_time_utc,
    event_date, mag AS magnitude, place, title, url, longitude, latitude, depth_km, run_date
FROM reports
