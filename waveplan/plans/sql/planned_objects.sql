SELECT
    upper(database_name || '.' || schema_name || '.' || model_name) AS full_name,
    count(*) AS plan_rows,
    arg_min(migration_wave, place) AS migration_wave,
    max(criticality_score) AS criticality_score,
    min(place) AS place
FROM ${migration_plan} JOIN ${wave_order} USING (migration_wave)
GROUP BY full_name
