SELECT database_name, schema_name, object_name, downstream_object_count FROM ${dependency_metrics}
