SELECT database_name, schema_name, object_name, downstream_view_count FROM ${dependency_metrics}
