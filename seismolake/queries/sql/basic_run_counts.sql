SELECT end_date AS run_date, count(origin) AS bronze_count, count(origin) AS silver_count,
    count(DISTINCT [event_date]) FILTER (origin IS NOT NULL) AS gold_count
FROM (SELECT DISTINCT end_date FROM feed_responses)
LEFT JOIN (SELECT * FROM json_reports WHERE origin = 'response') USING (end_date)
GROUP BY end_date
