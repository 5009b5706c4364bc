SELECT date_trunc('hour', make_timestamp(epoch_us(fetched_at))) AS hour_start,
    count(*) AS response_count,
    count(*) FILTER (attempt > 1) AS retry_count,
    count(*) FILTER (http_status IS NULL OR http_status != 200) AS failed_count,
    count(*) FILTER (http_status = 200 AND NOT usable) AS bad_payload_count,
    coalesce(sum(len(features)), 0)::BIGINT AS feature_count
FROM payloads
GROUP BY ALL
