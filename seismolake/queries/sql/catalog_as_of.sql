WITH known AS (
    SELECT *
    FROM reports, unnest([DATE '2024-01-31', DATE '2024-02-12', DATE '2024-02-29']) dates(as_of)
    WHERE valid AND run_date <= as_of
    QUALIFY row_number() OVER (
        PARTITION BY as_of, event_id ORDER BY updated_ms DESC NULLS LAST, record_id DESC
    ) = 1
)
SELECT as_of, event_id, event_ts, updated_ms, mag, sig,
    EXISTS (
        SELECT 1 FROM reports later
        WHERE later.valid AND later.event_id = known.event_id AND later.run_date > as_of
            AND coalesce(later.updated_ms > known.updated_ms, later.updated_ms IS NOT NULL)
    ) AS revised_later
FROM known
