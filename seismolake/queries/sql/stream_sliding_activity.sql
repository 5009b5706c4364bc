SELECT date_trunc('hour', event_ts) - to_hours(back) AS window_start,
    date_trunc('hour', event_ts) + to_hours(6 - back) AS window_end,
    net, count(*) AS report_count, count(DISTINCT event_id) AS event_count, max(mag) AS max_mag
FROM reports, range(6) hours(back)
WHERE valid
GROUP BY ALL
