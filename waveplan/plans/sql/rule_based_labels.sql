SELECT database_name, schema_name, model_name, object_type, impact_level, risk_level FROM ${migration_scoring}
