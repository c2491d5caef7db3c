WITH planned AS MATERIALIZED ${planned_objects}
SELECT
    dependent AS dependent_name, source AS source_name,
    d.migration_wave AS dependent_wave, s.migration_wave AS source_wave
FROM ${dependency_links}
JOIN planned d ON d.full_name = dependent
LEFT JOIN planned s ON s.full_name = source
WHERE s.place IS NULL OR s.place > d.place
