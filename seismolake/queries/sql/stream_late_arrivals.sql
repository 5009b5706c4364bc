SELECT run_date, event_date, (run_date - event_date)::INT AS days_late, count(*) AS late_rows,
    count(DISTINCT event_id) AS event_count,
    count(DISTINCT event_id) FILTER (first_run = run_date) AS unseen_count
FROM (SELECT *, min(run_date) OVER (PARTITION BY event_id) AS first_run FROM reports WHERE valid)
WHERE event_date < run_date
GROUP BY ALL
