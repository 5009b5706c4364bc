SELECT (row_number() OVER (ORDER BY event_count DESC, event_date, country_code, sig_class))::INT
    AS rank, *
FROM (
    SELECT event_second::DATE AS event_date, country_code, sig_class,
        count(*) AS event_count, max(mag) AS max_mag
    FROM catalogue JOIN countries USING (latitude, longitude)
    GROUP BY ALL
)
QUALIFY rank <= 20
