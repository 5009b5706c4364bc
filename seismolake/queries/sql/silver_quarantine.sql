SELECT record_id, run_date, event_id,
    CASE
        WHEN event_id IS NULL THEN 'missing_id'
        WHEN NOT on_globe THEN 'bad_coordinates'
        WHEN event_ts IS NULL THEN 'bad_time'
        WHEN kept THEN 'redelivered'
        ELSE 'superseded'
    END AS reason,
    count(*) - kept::INT AS rejected_rows
FROM (SELECT *, record_id IN (SELECT record_id FROM silver) AS kept FROM reports)
GROUP BY record_id, run_date, event_id, on_globe, event_ts, kept
HAVING rejected_rows > 0
