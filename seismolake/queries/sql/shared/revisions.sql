-- One valid report per event and revision time.
SELECT * FROM reports WHERE valid AND updated_ms IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id, updated_ms ORDER BY record_id DESC) = 1
