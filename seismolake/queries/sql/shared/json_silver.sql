-- Every JSON event in its latest valid revision within each run.
SELECT * FROM json_reports WHERE valid
QUALIFY row_number() OVER (
    PARTITION BY origin, run_date, event_id
    ORDER BY updated_ms DESC, time_ms DESC, longitude DESC, latitude DESC, sig DESC, mag DESC,
        depth_km DESC, title DESC, place DESC, mag_type DESC
) = 1
