WITH readings AS (
    SELECT event_id, lower(trim(mag_type, ' ')) AS scale, mag
    FROM reports
    WHERE valid AND mag IS NOT NULL AND scale != ''
    QUALIFY row_number() OVER (
        PARTITION BY event_id, scale ORDER BY updated_ms DESC NULLS LAST, record_id DESC
    ) = 1
)
SELECT x.scale AS from_scale, y.scale AS to_scale, count(*) AS pair_count,
    regr_slope(y.mag, x.mag) AS slope, regr_intercept(y.mag, x.mag) AS intercept
FROM readings x JOIN readings y ON x.event_id = y.event_id AND x.scale != y.scale
GROUP BY ALL
HAVING count(*) >= 10 AND count(DISTINCT x.mag) >= 2
