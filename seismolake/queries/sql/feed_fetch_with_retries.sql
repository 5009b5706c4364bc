WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY attempt, response_id) AS n,
        coalesce(http_status IN (429, 500, 502, 503, 504), true) AS retryable
    FROM payloads
),
ended AS (
    SELECT * FROM numbered WHERE n <= 6
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY retryable, if(retryable, -n, n)) = 1
)
SELECT request_id,
    CASE
        WHEN usable THEN 'ok'
        WHEN http_status = 200 THEN 'bad_payload'
        WHEN NOT retryable THEN 'refused'
        WHEN n = 6 THEN 'exhausted'
        ELSE 'unanswered'
    END AS outcome,
    coalesce(n, 0)::INT AS attempts, http_status AS last_status, len(features) AS feature_count
FROM feed_requests LEFT JOIN ended USING (request_id)
