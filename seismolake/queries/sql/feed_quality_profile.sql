SELECT run_date, net, count(*) AS row_count,
    count(*) - count(event_id) AS null_id,
    count(*) - count(mag) AS null_mag,
    count(*) - count(sig) AS null_sig,
    count(*) - count(depth_km) AS null_depth,
    count(*) - count(updated_ms) AS null_updated,
    count(*) FILTER (NOT on_globe) AS bad_coordinates,
    count(*) - count(event_ts) AS bad_time,
    count(*) FILTER (updated_ms < time_ms) AS updated_before_time,
    count(*) - count(DISTINCT record_id) AS redelivered
FROM reports
GROUP BY ALL
