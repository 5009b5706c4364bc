SELECT a_id AS event_id, count(*) OVER (PARTITION BY a_id) AS match_count,
    b_id AS match_id, delay_ms AS time_diff_ms, km AS distance_km
FROM event_pairs
WHERE abs(delay_ms) <= 16000 AND a_net != b_net AND km <= 100
QUALIFY row_number() OVER (PARTITION BY a_id ORDER BY abs(delay_ms), b_id) = 1
