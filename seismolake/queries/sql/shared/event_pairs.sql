-- Every ordered pair of events, with the delay and distance from a to b.
SELECT a.event_id AS a_id, a.mag AS a_mag, a.net AS a_net,
    b.event_id AS b_id, b.mag AS b_mag, b.net AS b_net,
    b.time_ms - a.time_ms AS delay_ms,
    12742 * asin(least(1, sqrt(
        pow(sin(radians(a.latitude - b.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
        * pow(sin(radians(a.longitude - b.longitude) / 2), 2)
    ))) AS km
FROM catalogue a, catalogue b
