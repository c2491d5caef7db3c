WITH planned AS MATERIALIZED ${planned_objects},
pulls AS (
    SELECT DISTINCT ON (source) source AS full_name, dependent, migration_wave, place
    FROM ${dependency_chains} JOIN planned ON planned.full_name = dependent
    ORDER BY source, place, dependent
)
SELECT
    full_name,
    own.migration_wave AS own_wave,
    if(pulls.place < ifnull(own.place, 5), pulls.migration_wave, own.migration_wave) AS adjusted_wave,
    if(pulls.place < ifnull(own.place, 5), pulls.dependent, NULL) AS pulled_by
FROM (SELECT full_name FROM planned UNION SELECT full_name FROM ${linked_objects})
LEFT JOIN planned own USING (full_name)
LEFT JOIN pulls USING (full_name)
