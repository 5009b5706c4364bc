WITH calendar AS (
    SELECT unnest(range(min(start_date), max(end_date), INTERVAL 1 DAY))::DATE AS day
    FROM feed_responses
),
uncovered AS (
    SELECT day, day - (row_number() OVER (ORDER BY day))::INT AS stretch
    FROM calendar ANTI JOIN payloads ON usable AND start_date <= day AND day < end_date
)
SELECT min(day) AS gap_start, max(day) + 1 AS gap_end, count(DISTINCT day)::INT AS day_count,
    count(DISTINCT request_id) AS failed_requests
FROM uncovered LEFT JOIN feed_responses ON start_date <= day AND day < end_date
GROUP BY stretch
