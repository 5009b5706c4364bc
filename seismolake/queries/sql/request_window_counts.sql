WITH trimmed AS (
    SELECT request_id, requested_on,
        nullif(trim(COLUMNS(['start_date', 'end_date', 'lookback_days', 'min_magnitude']), ' '), '')
    FROM feed_requests
),
resolved AS (
    SELECT request_id, try_cast(min_magnitude AS DOUBLE) AS lowest,
        coalesce(try_cast(start_date AS DATE),
            requested_on - coalesce(try_cast(lookback_days AS INT), 1))
            AS opens,
        coalesce(try_cast(end_date AS DATE), requested_on) AS closes,
        CASE
            WHEN start_date IS DISTINCT FROM try_cast(start_date AS DATE)::VARCHAR
                OR end_date IS DISTINCT FROM try_cast(end_date AS DATE)::VARCHAR
                OR NOT regexp_full_match(lookback_days, '[+-]?\d{1,5}')
                OR NOT regexp_full_match(min_magnitude, '[+-]?(\d+\.?\d*|\.\d+)')
                    THEN 'bad_parameter'
            WHEN closes < opens THEN 'bad_window'
            ELSE 'ok'
        END AS verdict
    FROM trimmed
)
SELECT request_id, verdict AS status,
    if(verdict = 'ok', opens, NULL) AS window_start,
    if(verdict = 'ok', closes, NULL) AS window_end,
    if(verdict = 'ok', count(event_id), NULL) AS event_count
FROM resolved
LEFT JOIN catalogue ON event_date >= opens AND event_date < closes
    AND (lowest IS NULL OR mag >= lowest)
GROUP BY request_id, verdict, opens, closes
