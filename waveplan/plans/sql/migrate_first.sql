SELECT
    database_name, schema_name, model_name, object_type,
    total_queries_90d, distinct_users_90d, downstream_object_count, criticality_score, migration_wave
FROM ${migration_plan} WHERE migration_wave = 'Wave 1'
