WITH links AS MATERIALIZED ${dependency_links},
queried AS MATERIALIZED (SELECT full_name FROM ${kept_entries} WHERE query_id IS NOT NULL)
SELECT
    o.full_name,
    (SELECT count(*) FROM links WHERE source = o.full_name) AS direct_dependents,
    (SELECT count(*) FROM links WHERE source = o.full_name AND dependent IN (FROM queried)) AS queried_dependents,
    (SELECT count(*) FROM links WHERE dependent = o.full_name) AS direct_sources
FROM ${linked_objects} o
WHERE o.full_name NOT IN (FROM queried)
