WITH RECURSIVE parents AS MATERIALIZED (
    SELECT b_id AS child, first(a_id ORDER BY delay_ms, a_id) AS parent
    FROM event_pairs
    WHERE a_mag > b_mag AND delay_ms BETWEEN 1 AND 168 * 3600000 AND km <= 50
    GROUP BY b_id
),
trees AS (
    SELECT event_id, NULL::VARCHAR AS parent_id, event_id AS root_id, 0 AS generation
    FROM catalogue ANTI JOIN parents ON child = event_id
    WHERE mag IS NOT NULL
    UNION ALL
    SELECT child, parent, root_id, generation + 1 FROM trees JOIN parents ON parent = event_id
)
SELECT *, count(*) OVER (PARTITION BY root_id) AS tree_size FROM trees
