WITH RECURSIVE chains AS MATERIALIZED ${dependency_chains},
stuck AS (SELECT dependent FROM chains WHERE source IN (SELECT source FROM chains WHERE source = dependent)),
open_links AS MATERIALIZED (SELECT * FROM ${dependency_links} WHERE dependent NOT IN (FROM stuck)),
walks(full_name, steps) AS (
    SELECT full_name, 0::BIGINT FROM ${linked_objects} WHERE full_name NOT IN (FROM stuck)
    UNION
    SELECT dependent, steps + 1 FROM walks JOIN open_links ON source = full_name
)
SELECT full_name, max(steps) AS build_level, build_level IS NULL AS blocked
FROM ${linked_objects} LEFT JOIN walks USING (full_name)
GROUP BY full_name
