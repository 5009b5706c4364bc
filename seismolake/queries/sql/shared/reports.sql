-- Every delivery as a flat row.
WITH flat AS (
    SELECT record_id, run_date, id AS event_id,
        geometry.coordinates[1] AS longitude,
        geometry.coordinates[2] AS latitude,
        geometry.coordinates[3] AS depth_km,
        properties.time AS time_ms, properties.updated AS updated_ms,
            properties.magtype AS mag_type,
        properties.mag, properties.sig, properties.place, properties.title, properties.url,
        properties.status, properties.net, properties.ids
    FROM quake_features
)
SELECT *,
    make_timestamp(if(time_ms BETWEEN -62135596800000 AND 253402300799999, time_ms, NULL) * 1000)
        AS event_ts,
    make_timestamp(if(updated_ms BETWEEN -62135596800000 AND 253402300799999, updated_ms, NULL)
        * 1000)
        AS updated_ts,
    event_ts - to_milliseconds(time_ms % 1000) AS event_second,
    updated_ts - to_milliseconds(updated_ms % 1000) AS updated_second,
    event_ts::DATE AS event_date,
    CASE WHEN sig < 100 THEN 'Low' WHEN sig < 500 THEN 'Moderate' ELSE 'High' END AS sig_class,
    coalesce(abs(longitude) <= 180 AND abs(latitude) <= 90, false) AS on_globe,
    event_id IS NOT NULL AND event_ts IS NOT NULL AND on_globe AS valid
FROM flat
