SELECT country_code,
    count(*) FILTER (sig_class ILIKE 'low') AS low_count,
    count(*) FILTER (sig_class ILIKE 'medium' OR sig_class ILIKE 'moderate') AS medium_count,
    count(*) FILTER (sig_class ILIKE 'high') AS high_count
FROM report_archive
GROUP BY ALL
