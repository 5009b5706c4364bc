-- Every event in its latest valid revision.
SELECT * FROM reports WHERE valid
QUALIFY row_number() OVER (
    PARTITION BY event_id ORDER BY updated_ms DESC NULLS LAST, record_id DESC
) = 1
