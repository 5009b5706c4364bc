WITH RECURSIVE neighbours AS MATERIALIZED (SELECT a_id, b_id FROM event_pairs WHERE km <= 10),
core AS (SELECT a_id AS id FROM neighbours GROUP BY a_id HAVING count(*) >= 10),
labels (id, label) USING KEY (id) AS (
    SELECT id, id FROM core
    UNION ALL
    SELECT b_id, min(changed.label)
    FROM labels changed JOIN neighbours ON a_id = changed.id JOIN recurring.labels known
        ON known.id = b_id
    WHERE changed.label < known.label
    GROUP BY b_id
)
SELECT a_id AS event_id,
    CASE WHEN count(*) >= 10 THEN 'core' WHEN count(label) > 0 THEN 'border' ELSE 'noise' END
        AS role,
    min(label) AS cluster_id
FROM neighbours LEFT JOIN labels ON id = b_id
GROUP BY a_id
