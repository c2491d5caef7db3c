SELECT
    database_name, schema_name, model_name, object_type,
    risk_level, downstream_object_count, downstream_objects_list, criticality_score, migration_wave
FROM ${migration_plan} WHERE risk_level = 'HIGH'
