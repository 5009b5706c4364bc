SELECT a_id AS event_id, a_mag AS mag,
    count(*) FILTER (delay_ms < 0) AS before_7d,
    count(*) FILTER (delay_ms BETWEEN 1 AND 86400000) AS after_1d,
    count(*) FILTER (delay_ms > 0) AS after_7d,
    max(b_mag) FILTER (delay_ms > 0) AS max_after_mag
FROM event_pairs
WHERE a_mag >= 5.5 AND abs(delay_ms) <= 7 * 86400000 AND km <= 100
GROUP BY ALL
