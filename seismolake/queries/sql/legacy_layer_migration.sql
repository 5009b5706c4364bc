SELECT id, event_ts::TIMESTAMP AS event_ts, mag, country_code,
    CASE lower(sig_class)
        WHEN 'low' THEN 'Low' WHEN 'medium' THEN 'Moderate' WHEN 'moderate' THEN 'Moderate'
        WHEN 'high' THEN 'High'
    END AS sig_class,
    date_trunc('month', event_ts::TIMESTAMP)::DATE AS event_month, count(*) AS copies
FROM report_archive
GROUP BY ALL
