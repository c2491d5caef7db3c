WITH objects AS MATERIALIZED (
    SELECT
        upper(database_name || '.' || schema_name || '.' || model_name) AS full_name,
        bool_or(migration_wave <> 'DEPRECATE') AS active
    FROM ${long_lookback_plan} GROUP BY ALL
), blockers AS (
    SELECT * FROM ${dependency_chains} WHERE dependent IN (SELECT full_name FROM objects WHERE active)
)
SELECT
    full_name,
    count(dependent) AS active_dependents,
    active_dependents > 0 AS blocked,
    first(dependent ORDER BY hops, dependent) AS nearest_blocker
FROM objects LEFT JOIN blockers ON source = full_name
WHERE NOT active
GROUP BY full_name
