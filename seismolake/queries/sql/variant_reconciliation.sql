SELECT event_date,
    count(*) FILTER (rules = 'basic') AS basic_count,
    count(*) FILTER (rules = 'legacy') AS legacy_count,
    count(*) FILTER (rules = 'curated') AS curated_count,
    count(*) FILTER (rules = 'current') AS current_count
FROM (
    SELECT 'basic' AS rules, event_date FROM reports
    UNION ALL SELECT 'legacy', if(time_ms IS NULL, DATE '1970-01-01', event_date) FROM reports
    UNION ALL SELECT 'curated', event_date FROM silver
    UNION ALL SELECT 'current', event_date FROM catalogue
)
GROUP BY ALL
