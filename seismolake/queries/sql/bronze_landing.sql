SELECT start_date AS run_date,
    count(*) FILTER (usable) AS payload_count,
    coalesce(sum(strlen(body)) FILTER (usable), 0)::BIGINT AS payload_bytes,
    coalesce(sum(len(features)), 0)::BIGINT AS feature_count,
    list_unique(flatten(list([f ->> 'id' FOR f IN features])))::BIGINT AS distinct_ids,
    count(*) FILTER (NOT usable) AS rejected_count
FROM payloads
GROUP BY start_date
