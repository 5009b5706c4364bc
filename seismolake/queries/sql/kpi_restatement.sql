WITH firsts AS (
    SELECT * FROM reports WHERE valid
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY run_date, record_id) = 1
)
SELECT event_date, country_code, sig_class,
    count(*) FILTER (is_first) AS first_count, count(*) FILTER (NOT is_first) AS current_count,
    current_count - first_count AS count_change
FROM (SELECT *, true AS is_first FROM firsts UNION ALL SELECT *, false FROM catalogue)
JOIN countries USING (latitude, longitude)
GROUP BY event_date, country_code, sig_class
HAVING count_change != 0
