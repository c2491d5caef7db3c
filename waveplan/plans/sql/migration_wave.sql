SELECT database_name, schema_name, model_name, object_type, migration_wave FROM ${long_lookback_plan}
