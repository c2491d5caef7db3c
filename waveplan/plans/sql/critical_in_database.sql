SELECT database_name, schema_name, model_name, object_type, criticality_score, migration_wave
FROM ${migration_plan} WHERE database_name = 'PROD_DB'
