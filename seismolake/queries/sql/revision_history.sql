WITH openings AS (
    SELECT *, (time_ms, longitude, latitude, depth_km, mag, sig) AS state
    FROM revisions
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY event_id ORDER BY updated_ms)
)
SELECT event_id, (row_number() OVER in_order)::INT AS version,
    updated_ms AS valid_from_ms, lead(updated_ms) OVER in_order AS valid_to_ms,
    time_ms, longitude, latitude, depth_km, mag, sig
FROM openings
WINDOW in_order AS (PARTITION BY event_id ORDER BY updated_ms)
