SELECT run_date, (row_number() OVER (PARTITION BY run_date ORDER BY time_ms DESC, event_id))::INT
    AS rank,
    event_id, event_second AS event_ts, mag, title
FROM silver
QUALIFY rank <= 10
