SELECT
    source AS full_name,
    count(DISTINCT user_name) FILTER (hit = source) AS direct_users,
    count(DISTINCT user_name) AS affected_users
FROM (SELECT DISTINCT source, unnest([source, dependent]) AS hit FROM ${dependency_chains})
LEFT JOIN ${kept_entries} reads ON reads.full_name = hit
GROUP BY source
