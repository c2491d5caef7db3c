SELECT
    database_name, schema_name, model_name, object_type,
    downstream_object_count, criticality_score, migration_wave
FROM ${migration_plan} WHERE downstream_object_count > 5
