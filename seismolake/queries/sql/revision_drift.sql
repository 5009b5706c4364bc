SELECT event_id, revision_count, b.updated_ms - a.updated_ms AS settle_ms,
    a.mag AS first_mag, b.mag AS last_mag,
    12742 * asin(least(1, sqrt(
        pow(sin(radians(a.latitude - b.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
        * pow(sin(radians(a.longitude - b.longitude) / 2), 2)
    ))) AS shift_km,
    a.sig_class AS first_class, b.sig_class AS last_class
FROM (
    SELECT event_id, count(*) AS revision_count, arg_min(r, updated_ms) AS a,
        arg_max(r, updated_ms) AS b
    FROM revisions r GROUP BY event_id
)
WHERE revision_count >= 2
