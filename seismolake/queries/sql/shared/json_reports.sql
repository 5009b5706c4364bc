-- Every JSON feature as a flat row.
WITH parsed AS (
    SELECT *,
        json_extract_string(feature, [
            '$.geometry.coordinates[0]', '$.geometry.coordinates[1]', '$.geometry.coordinates[2]',
            '$.properties.mag', '$.properties.sig', '$.properties.time', '$.properties.updated'
        ]) AS texts,
        [if(isfinite(x), x, NULL) FOR x IN [try_cast(t AS DOUBLE) FOR t IN texts]] AS numbers,
        [
            if(regexp_full_match(trim(t), '-?[0-9]+'), try_cast(t AS BIGINT),
                try_cast(trunc(try_cast(t AS DOUBLE)) AS BIGINT))
            FOR t IN texts
        ] AS integers
    FROM json_features
),
flat AS (
    SELECT origin, origin_id, position, run_date, end_date, feature, feature ->> 'id' AS event_id,
        numbers[1] AS longitude, numbers[2] AS latitude, numbers[3] AS depth_km, numbers[4] AS mag,
        numbers[5] AS exact_sig, integers[5]::INT AS sig, integers[6] AS time_ms,
            integers[7] AS updated_ms,
        feature ->> '$.properties.magType' AS mag_type,
        feature ->> '$.properties.place' AS place,
        feature ->> '$.properties.title' AS title,
        feature ->> '$.properties.url' AS url
    FROM parsed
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
