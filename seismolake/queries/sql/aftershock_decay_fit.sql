-- A ternary search on the mean log-likelihood, which is concave in the exponent.
WITH RECURSIVE search AS (
    SELECT a_id AS event_id, count(*) AS follower_count,
        avg(ln(delay_ms / 86400000 + 0.05)) AS mean_log,
        0.2::DOUBLE AS low, 3::DOUBLE AS high
    FROM event_pairs
    WHERE a_mag >= 5.5 AND delay_ms BETWEEN 1 AND 2592000000 AND km <= 100
    GROUP BY a_id
    HAVING count(*) >= 10
    UNION ALL
    SELECT event_id, follower_count, mean_log,
        if(scores[1] < scores[2], tries[1], low), if(scores[1] < scores[2], high, tries[2])
    FROM (
        SELECT *, [(2 * low + high) / 3, (low + 2 * high) / 3] AS tries,
            [-p * mean_log - ln((pow(30.05, 1 - p) - pow(0.05, 1 - p)) / (1 - p)) FOR p IN tries]
                AS scores
        FROM search
        WHERE high - low >= 1e-9
    )
)
SELECT event_id, follower_count, low AS decay_exponent FROM search WHERE high - low < 1e-9
