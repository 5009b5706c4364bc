SELECT sig_class,
    CASE lower(sig_class)
        WHEN 'low' THEN 'Low' WHEN 'medium' THEN 'Moderate' WHEN 'moderate' THEN 'Moderate'
        WHEN 'high' THEN 'High'
    END AS uniform_class,
    count(*) AS row_count
FROM report_archive
GROUP BY ALL
