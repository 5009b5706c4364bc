SELECT run_date, bronze_count, count(event_id) AS silver_count, count(event_id) AS gold_event_count,
    count(DISTINCT (event_second::DATE, country_code, sig_class)) FILTER (valid) AS kpi_row_count
FROM (SELECT run_date, count(*) AS bronze_count FROM quake_features GROUP BY ALL)
LEFT JOIN (SELECT * FROM silver JOIN countries USING (latitude, longitude)) USING (run_date)
GROUP BY ALL
