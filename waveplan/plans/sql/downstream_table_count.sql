SELECT database_name, schema_name, object_name, downstream_table_count FROM ${dependency_metrics}
