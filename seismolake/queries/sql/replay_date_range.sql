WITH replayed AS (
    SELECT * FROM reports
    WHERE valid AND (run_date NOT BETWEEN DATE '2024-02-01' AND DATE '2024-02-29' OR mag >= 5.5)
    QUALIFY row_number() OVER (
        PARTITION BY run_date, event_id ORDER BY updated_ms DESC NULLS LAST, record_id DESC
    ) = 1
)
SELECT run_date, event_second::DATE AS event_date, country_code, sig_class,
    count(*) AS event_count, avg(mag) AS avg_mag, max(mag) AS max_mag
FROM replayed JOIN countries USING (latitude, longitude)
GROUP BY ALL
