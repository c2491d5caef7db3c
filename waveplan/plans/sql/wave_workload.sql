SELECT
    migration_wave, count(DISTINCT full_name) AS objects,
    fsum(ifnull(elapsed_ms, 0)) AS elapsed_ms, fsum(ifnull(scanned_bytes, 0)) AS scanned_bytes
FROM ${planned_objects}
LEFT JOIN ${apportioned_query_cost} ON full_name = upper(database_name || '.' || schema_name || '.' || object_name)
GROUP BY migration_wave
