SELECT model_name, migration_wave, criticality_score, migration_rationale
FROM ${migration_plan}
ORDER BY criticality_score DESC, database_name, schema_name, model_name, object_type
LIMIT 10
