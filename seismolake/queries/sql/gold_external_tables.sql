SELECT run_date, country_code, count(*) AS event_rows, count(*) AS kpi_events, max(mag) AS max_mag
FROM silver JOIN countries USING (latitude, longitude)
GROUP BY ALL
