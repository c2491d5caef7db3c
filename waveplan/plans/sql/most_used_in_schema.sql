SELECT database_name, schema_name, model_name, object_type, total_queries_90d, criticality_score, migration_wave
FROM ${migration_plan} WHERE schema_name = 'ANALYTICS'
