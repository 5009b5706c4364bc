SELECT event_id, event_ts, longitude, latitude, mag
FROM catalogue
WHERE mag IS NOT NULL AND event_id NOT IN (
    SELECT b_id FROM event_pairs
    WHERE delay_ms > 0 AND a_mag >= b_mag
        AND delay_ms <= 86400000
            * pow(10, if(a_mag >= 6.5, 0.032 * a_mag + 2.7389, 0.5409 * a_mag - 0.547))
        AND km <= pow(10, 0.1238 * a_mag + 0.983)
)
