SELECT net, days::INT AS lookback_days, count(*) AS event_count,
    count(*) FILTER (updated_ms < epoch_ms(event_date::TIMESTAMP) + days * 86400000)
        AS caught_count,
    caught_count / event_count AS caught_share
FROM catalogue, range(1, 31) lookbacks(days)
WHERE updated_ms IS NOT NULL
GROUP BY net, days
