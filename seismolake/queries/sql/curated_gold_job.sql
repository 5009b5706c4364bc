SELECT event_id, longitude, latitude, depth_km AS elevation_km, title, place AS place_description,
    sig, mag, mag_type, event_second AS event_ts, updated_second AS updated_ts,
    event_second::DATE AS event_date, run_date, country_code, sig_class
FROM silver JOIN countries USING (latitude, longitude)
