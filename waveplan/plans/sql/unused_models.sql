SELECT
    database_name, schema_name, model_name, object_type,
    days_since_last_use, total_queries_90d, downstream_object_count, criticality_score, migration_wave
FROM ${long_lookback_plan} WHERE migration_wave = 'DEPRECATE'
