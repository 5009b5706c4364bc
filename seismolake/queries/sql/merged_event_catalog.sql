SELECT event_id, event_ts, longitude, latitude, depth_km, mag, sig, net,
    count(*) OVER members AS merged_count, count(DISTINCT net) OVER members AS net_count
FROM catalogue LEFT JOIN aliases ON alias = trim(lower(event_id), ' ')
WINDOW members AS (PARTITION BY coalesce(group_id, event_id))
QUALIFY row_number() OVER (members ORDER BY updated_ms DESC NULLS LAST, record_id DESC) = 1
