WITH versions AS (
    SELECT event_id, run_date, coalesce(max(updated_ms)::HUGEINT, -(1::HUGEINT << 64)) AS version
    FROM reports WHERE valid GROUP BY ALL
),
compared AS (
    SELECT v.event_id, v.run_date, v.version, max(earlier.version) AS known
    FROM versions v LEFT JOIN versions earlier
        ON v.event_id = earlier.event_id AND earlier.run_date < v.run_date
    GROUP BY ALL
)
SELECT run_date,
    count(*) FILTER (known IS NULL) AS new_count,
    count(*) FILTER (version > known) AS revised_count,
    count(*) FILTER (version = known) AS unchanged_count,
    count(*) FILTER (version < known) AS stale_count,
    (sum(new_count) OVER (ORDER BY run_date))::BIGINT AS catalog_size
FROM compared
GROUP BY run_date
