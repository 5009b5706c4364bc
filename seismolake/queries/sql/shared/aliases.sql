-- Every name that the feed uses for an event, with the least name that it is linked to.
WITH RECURSIVE sets AS (
    SELECT DISTINCT [
        trim(lower(name), ' ') FOR name IN list_prepend(event_id, string_split(ids, ','))
    ] AS names
    FROM reports
),
links AS (SELECT DISTINCT a, b FROM sets, unnest(names) x(a), unnest(names) y(b)
    WHERE a != '' AND b != ''),
reached AS (
    SELECT a, b FROM links
    UNION
    SELECT reached.a, links.b FROM reached JOIN links ON reached.b = links.a
)
SELECT a AS alias, min(b) AS group_id, count(*) AS group_size FROM reached GROUP BY a
