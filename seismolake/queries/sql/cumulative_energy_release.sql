SELECT event_id, country_code, row_number() OVER in_order AS sequence_no,
    pow(10, 1.5 * mag + 4.8) AS energy_j, sum(energy_j) OVER in_order AS cumulative_j,
    coalesce(mag > max(mag) OVER (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
        AS is_record
FROM catalogue JOIN countries USING (latitude, longitude)
WHERE mag IS NOT NULL
WINDOW in_order AS (PARTITION BY country_code ORDER BY time_ms, event_id)
