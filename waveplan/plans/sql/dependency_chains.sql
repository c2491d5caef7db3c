-- Every object with everything built on it, itself included if it is on a cycle, and the fewest links.
WITH RECURSIVE links AS MATERIALIZED ${dependency_links},
reach(source, frontier, seen, hops) AS (
    SELECT source, list(dependent), list(dependent), 1 FROM links GROUP BY source
    UNION ALL
    SELECT r.source, list(DISTINCT l.dependent), seen || list(DISTINCT l.dependent), hops + 1
    FROM (SELECT *, unnest(frontier) AS node FROM reach) r JOIN links l ON l.source = r.node
    WHERE NOT list_contains(seen, l.dependent)
    GROUP BY r.source, seen, hops
)
SELECT source, unnest(frontier) AS dependent, hops::BIGINT AS hops FROM reach
