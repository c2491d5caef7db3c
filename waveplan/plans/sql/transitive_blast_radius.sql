SELECT
    source AS full_name,
    count(*) FILTER (hops = 1) AS direct_dependents, count(*) AS all_dependents, max(hops) AS max_hops
FROM ${dependency_chains}
WHERE source <> dependent
GROUP BY source
